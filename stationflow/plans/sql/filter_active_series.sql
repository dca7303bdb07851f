-- Catalogue series holding data between 2000-01-01 and 2010-12-31.
WITH decoded AS (
    SELECT station, variable AS v,
           TRY_CAST(substr("begin", 1, 10) AS DATE) AS "begin",
           TRY_CAST(substr("end", 1, 10) AS DATE) AS "end",
           TRY_CAST(CASE WHEN regexp_matches(variable, '(\d),0,(\d+)/([^,]+),([^,]+),([^,]+),([^,]+)/(.*)') THEN regexp_extract(variable, '(\d),0,(\d+)/([^,]+),([^,]+),([^,]+),([^,]+)/(.*)', 1) END AS INTEGER) AS agg_code,
           TRY_CAST(CASE WHEN regexp_matches(variable, '(\d),0,(\d+)/([^,]+),([^,]+),([^,]+),([^,]+)/(.*)') THEN regexp_extract(variable, '(\d),0,(\d+)/([^,]+),([^,]+),([^,]+),([^,]+)/(.*)', 2) END AS INTEGER) AS agg_period,
           CASE WHEN regexp_matches(variable, '(\d),0,(\d+)/([^,]+),([^,]+),([^,]+),([^,]+)/(.*)') THEN regexp_extract(variable, '(\d),0,(\d+)/([^,]+),([^,]+),([^,]+),([^,]+)/(.*)', 3) END AS L1,
           CASE WHEN regexp_matches(variable, '(\d),0,(\d+)/([^,]+),([^,]+),([^,]+),([^,]+)/(.*)') THEN regexp_extract(variable, '(\d),0,(\d+)/([^,]+),([^,]+),([^,]+),([^,]+)/(.*)', 4) END AS L2,
           CASE WHEN regexp_matches(variable, '(\d),0,(\d+)/([^,]+),([^,]+),([^,]+),([^,]+)/(.*)') THEN regexp_extract(variable, '(\d),0,(\d+)/([^,]+),([^,]+),([^,]+),([^,]+)/(.*)', 5) END AS L3,
           CASE WHEN regexp_matches(variable, '(\d),0,(\d+)/([^,]+),([^,]+),([^,]+),([^,]+)/(.*)') THEN regexp_extract(variable, '(\d),0,(\d+)/([^,]+),([^,]+),([^,]+),([^,]+)/(.*)', 6) END AS L4,
           CASE WHEN regexp_matches(variable, '(\d),0,(\d+)/([^,]+),([^,]+),([^,]+),([^,]+)/(.*)') THEN regexp_extract(variable, '(\d),0,(\d+)/([^,]+),([^,]+),([^,]+),([^,]+)/(.*)', 7) END AS variable
    FROM series_catalog
),
catalog AS (
    SELECT s.id, s.name, s.network, s.lon, s.lat, s.height, s.ident,
           d.v, d."begin", d."end", d.agg_code, d.agg_period, d.L1, d.L2, d.L3, d.L4, d.variable
    FROM station_catalog s JOIN decoded d ON s.id = d.station
)
SELECT * FROM catalog WHERE "end" >= DATE '2000-01-01' AND "begin" <= DATE '2010-12-31'
