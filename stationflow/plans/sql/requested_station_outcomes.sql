-- What became of every station that an answered request named.
WITH {{precipitation}}, answers AS (
    SELECT p.task, s.task AS report, s.reject_reason IS NOT NULL OR r.rejected AS rejected
    FROM task_payloads p
    JOIN status s ON s.task = p.task OR regexp_replace(s.task, ' \(\d+\)$', '') = p.task
    JOIN rain_status r ON r.file_name = s.file_name
), asked AS (
    SELECT DISTINCT p.task, p.id, s.name
    FROM (SELECT task, unnest(station) AS id FROM task_payloads) p LEFT JOIN station_catalog s ON s.id = p.id
    WHERE p.id IS NOT NULL AND p.task IN (SELECT task FROM answers)
), delivered AS (
    SELECT a.task, o.id, count(*) AS n_rows, count(o.value) AS n_values
    FROM (SELECT * FROM observations UNION ALL SELECT * FROM rain) o
    JOIN (SELECT DISTINCT task, report FROM answers) a ON a.report = o.task
    GROUP BY ALL
), missed AS (
    SELECT task, name FROM coverage WHERE NOT kept UNION ALL SELECT task, name FROM rain_coverage WHERE NOT kept
)
SELECT q.task, q.id, coalesce(d.n_rows, 0) AS n_rows, coalesce(d.n_values, 0) AS n_values,
       CASE WHEN d.n_values > 0 THEN 'delivered'
            WHEN q.task NOT IN (SELECT task FROM answers WHERE NOT rejected) THEN 'rejected'
            WHEN (q.task, q.id) NOT IN (SELECT (a.task, r.id) FROM resolved r JOIN answers a ON a.report = r.task) THEN 'unresolved'
            WHEN (q.task, q.name) IN (SELECT (a.task, m.name) FROM missed m JOIN answers a ON a.report = m.task) THEN 'period_not_covered'
            ELSE 'no_values' END AS outcome
FROM asked q LEFT JOIN delivered d ON d.task = q.task AND d.id = q.id
