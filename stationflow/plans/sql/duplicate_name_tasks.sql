-- Station names listed more than once in a report.
WITH {{reports}}
SELECT task, name, CAST(count(*) AS BIGINT) AS n FROM listed GROUP BY task, name HAVING count(*) > 1
