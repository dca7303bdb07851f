-- Catalogue availability not yet delivered, day by day: every available day of each station and series
-- code minus every day a delivered request covered (a request is delivered for a station and code when the
-- store holds a row of them under the request's task or a re-download of it), grouped into runs of consecutive days.
WITH available AS (
    SELECT DISTINCT station AS id, variable AS v, CAST(d AS DATE) AS day
    FROM (
        SELECT station, variable,
               TRY_CAST(substr("begin", 1, 10) AS DATE) AS lo, TRY_CAST(substr("end", 1, 10) AS DATE) AS hi
        FROM series_catalog
    ) c, unnest(generate_series(CAST(c.lo AS TIMESTAMP), CAST(c.hi AS TIMESTAMP), INTERVAL 1 DAY)) AS g(d)
    WHERE station IS NOT NULL AND variable IS NOT NULL AND lo <= hi
), windows AS (
    SELECT task,
           CAST(try_strptime(begin_datetime, '%Y-%m-%dT%H:%M:%SZ') + INTERVAL 1 HOUR AS DATE) AS lo,
           CAST(try_strptime(end_datetime, '%Y-%m-%dT%H:%M:%SZ') - INTERVAL 1 MICROSECOND AS DATE) AS hi,
           CASE WHEN starts_with(variable, '[') THEN CAST(CAST(variable AS JSON) AS VARCHAR[]) ELSE [variable] END AS codes
    FROM task_payloads
), delivered AS (
    SELECT DISTINCT s.id, v.code AS v, CAST(d AS DATE) AS day
    FROM (
        SELECT DISTINCT regexp_replace(task, ' \(\d+\)$', '') AS task, id, variable FROM obs_archive WHERE id IS NOT NULL
    ) s
    JOIN windows w ON w.task = s.task
    CROSS JOIN unnest(w.codes) AS v(code)
    CROSS JOIN unnest(generate_series(CAST(w.lo AS TIMESTAMP), CAST(w.hi AS TIMESTAMP), INTERVAL 1 DAY)) AS g(d)
    WHERE w.lo <= w.hi AND s.variable = CASE regexp_extract(v.code, '(\d),0,\d+/', 1) WHEN '2' THEN 'T_MAX' WHEN '3' THEN 'T_MIN' END
), missing AS (
    SELECT * FROM available EXCEPT SELECT * FROM delivered
), runs AS (
    SELECT id, v, day, day - CAST(row_number() OVER (PARTITION BY id, v ORDER BY day) AS INTEGER) AS run
    FROM missing
)
SELECT id, v, min(day) AS gap_from, max(day) AS gap_to, CAST(count(*) AS BIGINT) AS n_days
FROM runs
GROUP BY id, v, run
