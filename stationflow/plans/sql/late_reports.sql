-- Each report file's delay after the request it answers (a re-download answers its base task's request);
-- payload request times are wall-clock Italian time despite their 'Z'; late means more than 168 hours.
WITH files AS (
    SELECT file_name, substr(regexp_replace(file_name, '\.csv$', ''), 8) AS task, landed_at
    FROM report_files
), requests AS (
    SELECT task, max(timezone('Europe/Rome', try_strptime(request_time, '%Y-%m-%dT%H:%M:%SZ'))) AS requested_at
    FROM task_payloads
    GROUP BY task
)
SELECT f.file_name, f.task, r.requested_at, f.landed_at,
       (epoch_us(f.landed_at) - epoch_us(r.requested_at)) / 3600000000.0 AS delay_hours,
       (epoch_us(f.landed_at) - epoch_us(r.requested_at)) / 3600000000.0 > 168 AS late
FROM files f
LEFT JOIN requests r ON regexp_replace(f.task, ' \([0-9]+\)$', '') = r.task
