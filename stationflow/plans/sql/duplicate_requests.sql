-- Station sections requested under more than one distinct valid task.
WITH invalid AS (
    SELECT unnest(regexp_extract_all(text, '[a-f0-9]{8}-[a-f0-9]{4}-[a-f0-9]{4}-[a-f0-9]{4}-[a-f0-9]{12}')) AS task_id
    FROM task_notes WHERE file = 'task_scartati.txt'
),
valid AS (
    SELECT l.* FROM request_ledger l WHERE NOT EXISTS (SELECT 1 FROM invalid i WHERE i.task_id = l.task_id)
)
SELECT id, v, timeline_section, CAST(count(DISTINCT task_id) AS BIGINT) AS n_tasks, list_sort(list(DISTINCT task_id)) AS task_ids
FROM valid GROUP BY id, v, timeline_section HAVING count(DISTINCT task_id) > 1
