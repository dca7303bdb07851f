-- Payload registry with UTC windows and series codes always as an array.
SELECT task, email,
       timezone('UTC', strptime(begin_datetime, '%Y-%m-%dT%H:%M:%SZ')) AS begin_datetime,
       timezone('UTC', strptime(end_datetime, '%Y-%m-%dT%H:%M:%SZ')) AS end_datetime,
       CASE WHEN starts_with(variable, '[') THEN CAST(CAST(variable AS JSON) AS VARCHAR[]) ELSE [variable] END AS variable,
       station, fmt, request_time
FROM task_payloads
