-- Ingested tasks without a stored payload.
WITH {{reports}}
SELECT DISTINCT task FROM resolved WHERE task NOT IN (SELECT task FROM task_payloads)
