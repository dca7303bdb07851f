-- Uncovered time ranges inside each station and variable's stored span.
SELECT id, variable, covered_to AS gap_start, start AS gap_end,
       CAST(epoch(start) - epoch(covered_to) AS BIGINT) AS gap_seconds
FROM (
    SELECT id, variable, start,
           max(stop) OVER (PARTITION BY id, variable ORDER BY start, stop
                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS covered_to
    FROM obs_archive
) WHERE start > covered_to
