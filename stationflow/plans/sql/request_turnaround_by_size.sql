-- Each stored request's size and the delay until the first report answering it (re-downloads included);
-- payload request times are wall-clock Italian time despite their 'Z'.
WITH requests AS (
    SELECT task,
           max(timezone('Europe/Rome', try_strptime(request_time, '%Y-%m-%dT%H:%M:%SZ'))) AS requested_at,
           CAST(max(len(list_distinct(station))) AS INTEGER) AS n_stations
    FROM task_payloads
    GROUP BY task
), landed AS (
    SELECT regexp_replace(substr(regexp_replace(file_name, '\.csv$', ''), 8), ' \([0-9]+\)$', '') AS task,
           min(landed_at) AS first_landed_at, count(*) AS n_reports
    FROM report_files
    GROUP BY 1
), estimated AS (
    SELECT task_id AS task, CAST(sum("count") AS BIGINT) AS estimated_lines
    FROM (SELECT DISTINCT * FROM request_ledger)
    GROUP BY task_id
)
SELECT r.task, r.requested_at, r.n_stations, e.estimated_lines,
       CAST(coalesce(l.n_reports, 0) AS BIGINT) AS n_reports, l.first_landed_at,
       (epoch_us(l.first_landed_at) - epoch_us(r.requested_at)) / 3600000000.0 AS delay_hours
FROM requests r
LEFT JOIN estimated e ON e.task = r.task
LEFT JOIN landed l ON l.task = r.task
