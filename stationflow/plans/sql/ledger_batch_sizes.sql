-- Each sent request's size recomputed from its distinct ledger rows.
WITH items AS (SELECT DISTINCT * FROM request_ledger),
per_task AS (
    SELECT task_id, CAST(count(DISTINCT id) AS BIGINT) AS n_items, min("from") AS first_from, max("to") AS last_to,
           min(agg_period) AS p
    FROM items GROUP BY task_id
)
SELECT task_id, n_items, first_from, last_to,
       CAST(((last_to - first_from) + 1) * 86400 * n_items // p AS BIGINT) AS size,
       ((last_to - first_from) + 1) * 86400 * n_items // p > 18000 AS over_limit
FROM per_task
