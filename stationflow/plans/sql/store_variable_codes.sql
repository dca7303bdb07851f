-- The codes that each stored label of a task stands for, from the task's payload and its ledger rows.
WITH asked AS (
    SELECT task, unnest(CASE WHEN starts_with(variable, '[') THEN CAST(CAST(variable AS JSON) AS VARCHAR[]) ELSE [variable] END) AS v
    FROM task_payloads
    UNION
    SELECT task_id, v FROM request_ledger
)
SELECT DISTINCT s.task, s.variable, a.v
FROM obs_archive s
LEFT JOIN asked a
    ON a.task = regexp_replace(s.task, ' \(\d+\)$', '')
    AND s.variable = CASE regexp_extract(a.v, '(\d),0,\d+/[^,]+,[^,]+,[^,]+,[^,]+/', 1) WHEN '2' THEN 'T_MAX' WHEN '3' THEN 'T_MIN' END
