-- Precipitation blocks of the reports: rejected files (`rain_status`), `rain_coverage` and `rain` observations.
{{reports}},
codes AS (
    SELECT task, unnest(CASE WHEN starts_with(variable, '[') THEN CAST(CAST(variable AS JSON) AS VARCHAR[]) ELSE [variable] END) AS code
    FROM task_payloads
    UNION ALL SELECT task_id, v FROM request_ledger
),
rain_tasks AS (
    SELECT task FROM (SELECT task, regexp_extract(code, '(\d),0,(\d+)/([^,]+),([^,]+),([^,]+),([^,]+)/(.*)', ['kind', 'period', 'a', 'b', 'c', 'd', 'variable']) AS c FROM codes)
    WHERE c.kind NOT IN ('2', '3')
    GROUP BY task HAVING bool_and(c.variable = 'B13011')
),
rain_blocks AS (
    SELECT * FROM labelled
    WHERE variable IS NULL AND regexp_replace(task, ' \(\d+\)$', '') IN (SELECT task FROM rain_tasks)
),
rain_lines AS (SELECT file_name, block, string_split(line, ',') AS f, line FROM (SELECT file_name, block, unnest(data) AS line FROM rain_blocks)),
rain_rows AS (
    SELECT file_name, block, try_strptime(f[1], '%Y-%m-%d %H:%M:%S%z') AS start, try_strptime(f[2], '%Y-%m-%d %H:%M:%S%z') AS stop,
           TRY_CAST(nullif(f[3], '') AS DOUBLE) AS value,
           coalesce(f[3], '') = '' OR regexp_full_match(f[3], '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') AS is_number
    FROM rain_lines
),
rain_status AS (
    SELECT file_name, task, reject_reason IS NOT NULL OR file_name IN (
        SELECT file_name FROM rain_rows WHERE start IS NULL OR stop IS NULL OR NOT is_number) AS rejected
    FROM status
),
rain_coverage AS (
    SELECT b.file_name, b.task, b.block, b.name,
           NOT coalesce(CAST(timezone('UTC', b.lo) AS DATE) > CAST(left(p.begin_datetime, 10) AS DATE)
                        OR CAST(timezone('UTC', b.hi) AS DATE) < CAST(left(p.end_datetime, 10) AS DATE), false) AS kept
    FROM (SELECT b.file_name, b.task, b.block, b.name, min(r.start) AS lo, max(r.stop) AS hi
          FROM rain_blocks b LEFT JOIN rain_rows r USING (file_name, block) GROUP BY ALL) b
    LEFT JOIN task_payloads p ON p.task = b.task
    WHERE b.file_name IN (SELECT file_name FROM rain_status WHERE NOT rejected)
),
rain AS (
    SELECT r.start, r.stop, r.value, 'B13011' AS variable, s.id, c.task
    FROM rain_coverage c
    JOIN rain_rows r USING (file_name, block)
    JOIN resolved s ON s.task = c.task AND s.name = c.name
    WHERE c.kept
)
