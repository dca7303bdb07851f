-- What the store holds per station and variable.
SELECT id, variable, min(start) AS first_start, max(stop) AS last_stop, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(value) AS BIGINT) AS n_values, CAST(count(DISTINCT task) AS BIGINT) AS n_tasks
FROM obs_archive GROUP BY id, variable
