-- Lower-case UUIDs found in the discarded-task notes, repeats kept.
SELECT unnest(regexp_extract_all(text, '[a-f0-9]{8}-[a-f0-9]{4}-[a-f0-9]{4}-[a-f0-9]{4}-[a-f0-9]{12}')) AS task_id
FROM task_notes WHERE file = 'task_scartati.txt'
