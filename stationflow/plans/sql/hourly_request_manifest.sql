-- One payload per batch of the hourly-temperature extract in 730-day sections.
WITH RECURSIVE params AS (SELECT DATE '1990-01-01' AS f, DATE '2025-01-01' AS t, 730 AS n, 'B12101' AS variable, [2, 3] AS kinds, 3600 AS period),
{{manifest}}
SELECT * FROM manifest
