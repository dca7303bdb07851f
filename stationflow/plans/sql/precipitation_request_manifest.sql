-- One payload per batch of the daily-precipitation example extract.
WITH RECURSIVE params AS (SELECT DATE '1989-01-01' AS f, DATE '2021-01-01' AS t, 5475 AS n, 'B13011' AS variable, [1] AS kinds, 86400 AS period),
{{manifest}}
SELECT * FROM manifest
