-- Daily extremes (`daily`), and their days with values for 20 hours (`counting`).
intervals AS (
    SELECT DISTINCT id, variable, value, epoch_us(start) AS lo, epoch_us(stop) AS hi,
           CAST(timezone('Europe/Rome', make_timestamptz((epoch_us(start) + epoch_us(stop)) // 2)) AS DATE) AS day
    FROM obs_archive
    WHERE variable IN ('T_MAX', 'T_MIN') AND value IS NOT NULL AND NOT isnan(value)
      AND stop > start AND epoch_us(stop) - epoch_us(start) <= 90_000_000_000
), reached AS (
    SELECT *, max(hi) OVER (PARTITION BY id, day, variable ORDER BY lo, hi
                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS covered_to
    FROM intervals
), daily AS (
    SELECT id, day, min(value) FILTER (variable = 'T_MIN') AS t_min, max(value) FILTER (variable = 'T_MAX') AS t_max,
           CAST(coalesce(sum(greatest(hi - greatest(lo, coalesce(covered_to, lo)), 0)) FILTER (variable = 'T_MIN'), 0) // 1000000 AS BIGINT) AS min_seconds,
           CAST(coalesce(sum(greatest(hi - greatest(lo, coalesce(covered_to, lo)), 0)) FILTER (variable = 'T_MAX'), 0) // 1000000 AS BIGINT) AS max_seconds
    FROM reached GROUP BY id, day
), counting AS (
    SELECT id, day, 'T_MAX' AS variable, t_max AS value FROM daily WHERE max_seconds >= 20 * 3600
    UNION ALL
    SELECT id, day, 'T_MIN', t_min FROM daily WHERE min_seconds >= 20 * 3600
)
