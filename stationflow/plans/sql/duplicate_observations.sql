-- Non-null observations whose station, start and variable occur more than once.
SELECT start, stop, value, variable, id, task FROM (
    SELECT *, count(*) OVER (PARTITION BY id, start, variable) AS n FROM obs_archive
) WHERE n > 1 AND value IS NOT NULL
