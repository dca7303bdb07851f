-- Disagreements between the ledger and the payload registry.
WITH l AS (
    SELECT task_id AS task, list_sort(list(DISTINCT id)) AS ids, list_sort(list(DISTINCT v)) AS codes,
           strftime(min("from") - INTERVAL 1 HOUR, '%Y-%m-%dT%H:%M:%SZ') AS b,
           strftime(max("to") + INTERVAL 1 DAY, '%Y-%m-%dT%H:%M:%SZ') AS e
    FROM request_ledger GROUP BY task_id
),
p AS (
    SELECT task, list_sort(list_distinct(station)) AS ids,
           list_sort(list_distinct(CASE WHEN starts_with(variable, '[') THEN CAST(CAST(variable AS JSON) AS VARCHAR[]) ELSE [variable] END)) AS codes,
           begin_datetime AS b, end_datetime AS e
    FROM task_payloads
)
SELECT l.task, 'no_payload' AS issue FROM l WHERE l.task NOT IN (SELECT task FROM p)
UNION ALL
SELECT p.task, 'no_ledger' FROM p WHERE p.task NOT IN (SELECT task FROM l)
UNION ALL
SELECT l.task, 'stations' FROM l JOIN p USING (task) WHERE l.ids IS DISTINCT FROM p.ids
UNION ALL
SELECT l.task, 'variable' FROM l JOIN p USING (task) WHERE l.codes IS DISTINCT FROM p.codes
UNION ALL
SELECT l.task, 'window' FROM l JOIN p USING (task) WHERE l.b IS DISTINCT FROM p.b OR l.e IS DISTINCT FROM p.e
