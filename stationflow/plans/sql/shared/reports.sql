-- Report files cut into blocks, parsed, checked and resolved: `observations`, `rejects` and the steps before them.
files AS (
    SELECT file_name,
           substr(regexp_replace(file_name, '\.csv$', ''), 8) AS task,
           regexp_replace(regexp_replace(regexp_replace(content, '\r\n?', chr(10), 'g'), '^[^\n]*\n?', ''), '^\n+|\n+$', '', 'g') AS body
    FROM report_files
),
file_blocks AS (
    SELECT file_name, task,
           CASE WHEN body = '' THEN []::VARCHAR[] ELSE regexp_split_to_array(body, '\n{2,}') END AS t
    FROM files
),
blocks0 AS (
    SELECT file_name, task, len(t) AS n_blocks, unnest(t) AS text, generate_subscripts(t, 1) AS pos
    FROM file_blocks WHERE len(t) >= 2
),
blocks AS (
    SELECT file_name, task, n_blocks, CAST(pos - 1 AS INTEGER) AS block,
           CASE WHEN pos = n_blocks THEN 'footer' WHEN pos = n_blocks - 1 THEN 'stations' ELSE 'measurement' END AS role,
           string_split(text, chr(10)) AS lines
    FROM blocks0
),
labelled AS (
    SELECT file_name, task, block, lines[1] AS name,
           CASE regexp_extract(coalesce(lines[2], ''), '(minima|massima)', 1)
                WHEN 'minima' THEN 'T_MIN' WHEN 'massima' THEN 'T_MAX' END AS variable,
           lines[3:] AS data
    FROM blocks WHERE role = 'measurement'
),
mrows AS (
    SELECT file_name, task, block, name, variable, unnest(data) AS line FROM labelled WHERE variable IS NOT NULL
),
prow AS (
    SELECT file_name, task, block, name, variable,
           try_strptime(string_split(line, ',')[1], '%Y-%m-%d %H:%M:%S%z') AS start,
           try_strptime(string_split(line, ',')[2], '%Y-%m-%d %H:%M:%S%z') AS stop,
           CASE WHEN coalesce(string_split(line, ',')[3], '') = '' THEN NULL
                ELSE TRY_CAST(string_split(line, ',')[3] AS DOUBLE) END AS value,
           regexp_matches(line, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}[+-]\d{2}:\d{2},\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}[+-]\d{2}:\d{2}(,([+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?)?(,.*)?)?$') AS well_formed
    FROM mrows
),
srows AS (
    SELECT file_name, task, unnest(lines[2:]) AS line, generate_subscripts(lines[2:], 1) AS line_no
    FROM blocks WHERE role = 'stations'
),
sfields AS (
    SELECT file_name, task, CAST(line_no AS INTEGER) AS line,
           list_transform(regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1),
               lambda x: NULLIF(CASE WHEN starts_with(x, '"') AND length(x) >= 2 AND ends_with(x, '"')
                                THEN replace(x[2:-2], '""', '"') ELSE x END, '')) AS f
    FROM srows
),
stations_raw AS (
    SELECT file_name, task, line, f[1] AS name, f[2] AS network, f[3] AS comune, f[4] AS provincia,
           f[5] AS regione, f[6] AS nazione, f[7] AS elevation, f[8] AS lon, f[9] AS lat, f[10] AS bacino
    FROM sfields
),
bad_station AS (
    SELECT DISTINCT file_name FROM stations_raw
    WHERE NOT ((elevation IS NULL OR regexp_matches(elevation, '^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$'))
           AND (lon IS NULL OR regexp_matches(lon, '^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$'))
           AND (lat IS NULL OR regexp_matches(lat, '^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$')))
),
bad_value AS (
    SELECT DISTINCT file_name FROM prow WHERE NOT (well_formed AND start IS NOT NULL AND stop IS NOT NULL)
),
status AS (
    SELECT file_name, task, len(t) AS n_blocks,
           CASE WHEN len(t) < 2 THEN 'short_file'
                WHEN file_name IN (SELECT file_name FROM bad_station) THEN 'bad_station_table'
                WHEN file_name IN (SELECT file_name FROM bad_value) THEN 'bad_value' END AS reject_reason
    FROM file_blocks
),
ok_files AS (SELECT file_name FROM status WHERE reject_reason IS NULL),
listed AS (
    SELECT task, line, name, network, comune, provincia, regione, nazione,
           TRY_CAST(elevation AS DOUBLE) AS elevation, TRY_CAST(lon AS DOUBLE) AS lon, TRY_CAST(lat AS DOUBLE) AS lat, bacino
    FROM stations_raw WHERE file_name IN (SELECT file_name FROM ok_files)
),
measurements AS (
    SELECT task, block, name, variable, start, stop, value
    FROM prow WHERE file_name IN (SELECT file_name FROM ok_files)
),
bounds AS (
    SELECT l.file_name, l.task, l.block, l.name, l.variable,
           CAST(count(p.start) AS BIGINT) AS n_rows, min(p.start) AS first_start, max(p.stop) AS last_stop
    FROM labelled l LEFT JOIN prow p ON p.file_name = l.file_name AND p.block = l.block
    WHERE l.variable IS NOT NULL AND l.file_name IN (SELECT file_name FROM ok_files)
    GROUP BY l.file_name, l.task, l.block, l.name, l.variable
),
coverage AS (
    SELECT b.*,
           NOT coalesce(p.task IS NOT NULL AND b.n_rows > 0
                        AND (CAST(timezone('UTC', b.first_start) AS DATE) > CAST(try_strptime(p.begin_datetime, '%Y-%m-%dT%H:%M:%SZ') AS DATE)
                             OR CAST(timezone('UTC', b.last_stop) AS DATE) < CAST(try_strptime(p.end_datetime, '%Y-%m-%dT%H:%M:%SZ') AS DATE)),
                        false) AS kept
    FROM bounds b LEFT JOIN task_payloads p ON p.task = b.task
),
remaining AS (
    SELECT * FROM (SELECT *, count(*) OVER (PARTITION BY task, name) AS name_count FROM listed) WHERE name_count = 1
),
by_payload AS (
    SELECT s.id, s.name, s.network, s.lon, s.lat, s.height, s.ident, r.task
    FROM (SELECT DISTINCT task, unnest(list_distinct(station)) AS id FROM task_payloads) r
    JOIN station_catalog s ON s.id = r.id
    WHERE EXISTS (SELECT 1 FROM remaining m WHERE m.task = r.task AND m.network = s.network AND m.name = s.name)
),
holders AS (SELECT network, name, count(*) AS n FROM station_catalog GROUP BY network, name),
candidates AS (
    SELECT s.*, q.task, h.n AS holders
    FROM (SELECT DISTINCT task, network, name FROM remaining WHERE task NOT IN (SELECT task FROM task_payloads)) q
    JOIN station_catalog s ON s.network = q.network AND s.name = q.name
    JOIN holders h ON h.network = s.network AND h.name = s.name
),
resolved AS (
    SELECT * FROM by_payload
    UNION ALL
    SELECT id, name, network, lon, lat, height, ident, task FROM candidates WHERE holders = 1
    UNION ALL
    SELECT id, name, network, lon, lat, height, ident, task FROM candidates c
    WHERE holders > 1 AND EXISTS (
        SELECT 1 FROM remaining r
        WHERE r.task = c.task AND r.network = c.network AND r.name = c.name
          AND floor(r.lon * 1000000.0) = c.lon AND floor(r.lat * 1000000.0) = c.lat
          AND CAST(trunc(r.elevation) AS BIGINT) = CAST(trunc(c.height) AS BIGINT))
),
targets AS (
    SELECT c.task, c.block, r.id
    FROM coverage c JOIN resolved r ON r.task = c.task AND r.name = c.name
    WHERE c.kept
),
observations AS (
    SELECT m.start, m.stop, m.value, m.variable, t.id, m.task
    FROM measurements m JOIN targets t ON t.task = m.task AND t.block = m.block
),
rejects AS (
    SELECT file_name, task, CAST(NULL AS INTEGER) AS block, reject_reason AS reason FROM status WHERE reject_reason IS NOT NULL
    UNION ALL
    SELECT l.file_name, l.task, l.block, 'unknown_header' FROM labelled l
    WHERE l.variable IS NULL AND l.file_name IN (SELECT file_name FROM ok_files)
    UNION ALL
    SELECT file_name, task, block, 'period_not_covered' FROM coverage WHERE NOT kept
)
