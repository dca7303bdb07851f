-- Frost, ice and summer days and tropical nights per station and year, with the longest runs.
WITH {{daily}}, kinds AS (
    SELECT id, year(day) AS year, day, variable, value,
           CASE variable WHEN 'T_MAX' THEN value > 25 ELSE value < 0 END AS in_run
    FROM counting
), numbered AS (
    -- A run starts wherever the day before does not belong to it.
    SELECT *, sum(CASE WHEN before = day - 1 THEN 0 ELSE 1 END) OVER (PARTITION BY id, year, variable ORDER BY day) AS run
    FROM (SELECT *, lag(day) OVER (PARTITION BY id, year, variable ORDER BY day) AS before FROM kinds WHERE in_run)
), runs AS (
    SELECT id, year, variable, max(n) AS longest
    FROM (SELECT id, year, variable, run, count(*) AS n FROM numbered GROUP BY ALL) GROUP BY ALL
), highs AS (
    SELECT id, year, count(*) AS n, count(*) FILTER (value > 25) AS summer, count(*) FILTER (value < 0) AS ice
    FROM kinds WHERE variable = 'T_MAX' GROUP BY ALL
), lows AS (
    SELECT id, year, count(*) AS n, count(*) FILTER (value < 0) AS frost, count(*) FILTER (value > 20) AS tropical
    FROM kinds WHERE variable = 'T_MIN' GROUP BY ALL
)
SELECT id, CAST(year AS INTEGER) AS year, coalesce(h.n, 0) AS max_days, coalesce(l.n, 0) AS min_days,
       h.summer AS summer_days, h.ice AS ice_days, l.frost AS frost_days, l.tropical AS tropical_nights,
       CASE WHEN h.n > 0 THEN coalesce(s.longest, 0) END AS longest_summer_run,
       CASE WHEN l.n > 0 THEN coalesce(f.longest, 0) END AS longest_frost_run
FROM highs h FULL JOIN lows l USING (id, year)
LEFT JOIN (SELECT * FROM runs WHERE variable = 'T_MAX') s USING (id, year)
LEFT JOIN (SELECT * FROM runs WHERE variable = 'T_MIN') f USING (id, year)
