-- Measurement rows the ingest leaves out, per task, report station name, variable and reason (the
-- same parse, coverage and resolution as the ingest; a block's rows are its lines after name and header).
WITH {{reports}},
lost AS (
    SELECT s.task, l.name, l.variable, s.reject_reason AS reason, 1 AS blocks, len(l.data) AS n_rows
    FROM status s JOIN labelled l ON l.file_name = s.file_name
    WHERE s.reject_reason IS NOT NULL
    UNION ALL
    SELECT s.task, NULL, NULL, s.reject_reason, 0, 0
    FROM status s
    WHERE s.reject_reason IS NOT NULL AND NOT EXISTS (SELECT 1 FROM labelled l WHERE l.file_name = s.file_name)
    UNION ALL
    SELECT task, name, variable, 'unknown_header', 1, len(data)
    FROM labelled WHERE variable IS NULL AND file_name IN (SELECT file_name FROM ok_files)
    UNION ALL
    SELECT task, name, variable, 'period_not_covered', 1, n_rows FROM coverage WHERE NOT kept
    UNION ALL
    SELECT c.task, c.name, c.variable, 'unresolved_name', 1, c.n_rows
    FROM coverage c
    WHERE c.kept AND NOT EXISTS (SELECT 1 FROM targets t WHERE t.task = c.task AND t.block = c.block)
)
SELECT task, name, variable, reason, CAST(sum(blocks) AS BIGINT) AS n_blocks, CAST(sum(n_rows) AS BIGINT) AS n_rows
FROM lost
GROUP BY task, name, variable, reason
