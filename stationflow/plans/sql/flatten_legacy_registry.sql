-- The nested legacy registry flattened to one row per station, aggregation code and section.
WITH docs AS (
    SELECT id, CAST(CAST(doc AS JSON) AS MAP(VARCHAR, MAP(VARCHAR, VARCHAR))) AS m FROM legacy_registry
),
codes AS (SELECT id, unnest(map_entries(m)) AS e FROM docs),
parts AS (SELECT id, e.key AS code_key, unnest(map_entries(e.value)) AS p FROM codes)
SELECT id, TRY_CAST(code_key AS INTEGER) AS agg_code, TRY_CAST(p.key AS INTEGER) AS part, p.value AS task
FROM parts WHERE p.value IS NOT NULL AND p.value <> ''
