-- Normal minimum and maximum temperature per station and calendar month, from 1991 to 2020.
WITH {{daily}}, months AS (
    SELECT id, variable, year(day) AS y, month(day) AS m, avg(value) AS mean
    FROM counting WHERE year(day) BETWEEN 1991 AND 2020
    GROUP BY ALL HAVING day(last_day(min(day))) - count(*) <= 10
)
SELECT id, variable, CAST(m AS INTEGER) AS month, avg(mean) AS normal, count(*) AS n_years FROM months GROUP BY id, variable, m
