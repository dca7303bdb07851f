-- Failed tasks from the request log and the hand-kept lists.
SELECT unnest(regexp_extract_all(text, 'Errore nella richiesta #([0-9\-a-z]+)', 1)) AS task, 'log' AS source
FROM task_notes WHERE file = 'log_richieste.txt'
UNION ALL
SELECT task, 'list' AS source FROM (
    SELECT regexp_replace(text, '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g') AS task
    FROM task_notes WHERE starts_with(file, 'invalid/') AND ends_with(file, '.txt')
) WHERE task <> '' AND task <> 'task'
