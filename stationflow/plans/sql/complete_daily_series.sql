-- Every day of each station's series; missing ones follow the neighbours and the usual difference from them.
WITH {{neighbours}}, calendar AS (
    SELECT id, variable, CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day
    FROM known GROUP BY id, variable
), usual AS (
    SELECT id, variable, month(day) AS m, avg(value - expected) AS difference FROM checked GROUP BY ALL
)
SELECT c.id, c.variable, c.day, coalesce(k.value, e.expected + u.difference) AS value,
       CASE WHEN k.value IS NOT NULL THEN 'measured' WHEN e.expected + u.difference IS NOT NULL THEN 'estimated'
            ELSE 'missing' END AS source
FROM calendar c
LEFT JOIN known k ON k.id = c.id AND k.variable = c.variable AND k.day = c.day
LEFT JOIN expected e ON e.id = c.id AND e.variable = c.variable AND e.day = c.day
LEFT JOIN usual u ON u.id = c.id AND u.variable = c.variable AND u.m = month(c.day)
