-- Listed report stations without a resolved station.
WITH {{reports}}
SELECT task, line, name, network,
       CASE WHEN count(*) OVER (PARTITION BY task, name) > 1 THEN 'repeated_name' ELSE 'no_match' END AS reason
FROM listed l
QUALIFY NOT EXISTS (SELECT 1 FROM resolved r WHERE r.task = l.task AND r.network = l.network AND r.name = l.name)
