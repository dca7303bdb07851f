-- One value per station, variable and interval, from the newest request that has one.
WITH dated AS (
    SELECT o.start, o.stop, CASE WHEN isnan(o.value) THEN NULL ELSE o.value END AS value, o.variable, o.id, o.task,
           p.request_time
    FROM obs_archive o LEFT JOIN task_payloads p ON p.task = regexp_replace(o.task, ' \(\d+\)$', '')
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY id, variable, start, stop
                                 ORDER BY value IS NULL, request_time DESC NULLS LAST, task DESC, value DESC) AS place
    FROM dated
), counted AS (
    SELECT id, variable, start, stop, count(DISTINCT value) AS n_distinct FROM dated GROUP BY ALL
)
SELECT r.start, r.stop, r.value, r.variable, r.id, r.task, c.n_distinct
FROM ranked r JOIN counted c USING (id, variable, start, stop)
WHERE place = 1
