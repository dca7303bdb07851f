-- One line per report file.
WITH {{reports}}
SELECT f.file_name, s.task,
       CAST(coalesce((SELECT count(*) FROM blocks b WHERE b.file_name = f.file_name AND b.role = 'measurement'), 0) AS INTEGER) AS n_measurement_blocks,
       CAST(CASE WHEN s.reject_reason IS NULL THEN (SELECT count(*) FROM listed l WHERE l.task = s.task) ELSE 0 END AS BIGINT) AS n_station_rows,
       CAST((SELECT count(*) FROM observations o WHERE o.task = s.task) AS BIGINT) AS n_observations,
       s.task IN (SELECT task FROM task_payloads) AS has_payload,
       s.task IN (SELECT task_id FROM request_ledger) AS in_ledger,
       s.reject_reason
FROM report_files f JOIN status s ON s.file_name = f.file_name
