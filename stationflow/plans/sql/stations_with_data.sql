-- One example non-null observation per station.
SELECT start, stop, value, variable, id, task FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY start, variable, task, stop, value) AS rn
    FROM obs_archive WHERE value IS NOT NULL
) WHERE rn = 1
