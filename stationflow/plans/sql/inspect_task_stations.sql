-- Resolved stations with every catalogue series they offer.
WITH {{reports}},
decoded AS (
    SELECT station, variable AS v,
           TRY_CAST(substr("begin", 1, 10) AS DATE) AS "begin",
           TRY_CAST(substr("end", 1, 10) AS DATE) AS "end",
           TRY_CAST(CASE WHEN regexp_matches(variable, '(\d),0,(\d+)/([^,]+),([^,]+),([^,]+),([^,]+)/(.*)') THEN regexp_extract(variable, '(\d),0,(\d+)/([^,]+),([^,]+),([^,]+),([^,]+)/(.*)', 1) END AS INTEGER) AS agg_code,
           TRY_CAST(CASE WHEN regexp_matches(variable, '(\d),0,(\d+)/([^,]+),([^,]+),([^,]+),([^,]+)/(.*)') THEN regexp_extract(variable, '(\d),0,(\d+)/([^,]+),([^,]+),([^,]+),([^,]+)/(.*)', 2) END AS INTEGER) AS agg_period
    FROM series_catalog
)
SELECT r.task, r.id, r.name, r.network, d."begin", d."end", d.agg_period, d.agg_code, r.lon, r.lat
FROM resolved r JOIN decoded d ON d.station = r.id
