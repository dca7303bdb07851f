-- Estimated lines per request against the stored rows of its task.
WITH est AS (SELECT task_id, CAST(sum("count") AS BIGINT) AS estimated FROM (SELECT DISTINCT * FROM request_ledger) GROUP BY task_id),
rec AS (SELECT task AS task_id, CAST(count(*) AS BIGINT) AS received FROM obs_archive GROUP BY task)
SELECT task_id, estimated, received, CASE WHEN estimated <> 0 THEN received / estimated END AS ratio
FROM est JOIN rec USING (task_id)
