-- Precipitation per station and month, from each day's longest intervals that cover 20 hours.
WITH {{precipitation}}, chosen AS (
    SELECT r.id, r.start, r.stop, r.value, epoch_us(r.stop) - epoch_us(r.start) AS long
    FROM rain r LEFT JOIN task_payloads p ON p.task = regexp_replace(r.task, ' \(\d+\)$', '')
    WHERE r.value IS NOT NULL AND NOT isnan(r.value)
    QUALIFY row_number() OVER (PARTITION BY r.id, r.start, r.stop
                               ORDER BY p.request_time DESC NULLS LAST, r.task DESC, r.value DESC) = 1
), amounts AS (
    SELECT id, CAST(timezone('Europe/Rome', make_timestamptz((epoch_us(start) + epoch_us(stop)) // 2)) AS DATE) AS day,
           long, round(sum(value), 9) AS amount
    FROM chosen WHERE long > 0 AND long <= 25 * 3600000000
    GROUP BY ALL HAVING count(*) * long >= 20 * 3600000000
), days AS (
    SELECT id, day, amount FROM amounts QUALIFY row_number() OVER (PARTITION BY id, day ORDER BY long DESC) = 1
)
SELECT id, CAST(date_trunc('month', day) AS DATE) AS month, sum(amount) AS total, count(*) AS n_days,
       count(*) FILTER (amount >= 1) AS wet_days, max(amount) AS max_day
FROM days GROUP BY ALL
