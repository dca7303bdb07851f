-- Pending daily-temperature items packed first-fit into batches.
WITH RECURSIVE params AS (SELECT DATE '1990-01-01' AS f, DATE '2025-01-01' AS t, 5475 AS n, 'B12101' AS variable, [2, 3] AS kinds, 86400 AS period),
{{manifest}}
SELECT name, id, v, "from", "to", "count", timeline_section, agg_period, batch_no, position FROM packed
