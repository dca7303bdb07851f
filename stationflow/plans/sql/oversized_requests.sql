-- Hourly queue items over 18000 estimated lines.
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
),
params AS (SELECT DATE '1990-01-01' AS f, DATE '2025-01-01' AS t, 5475 AS n),
sections AS (
    SELECT CAST(k AS INTEGER) AS timeline_section,
           f + CAST(k * n AS INTEGER) AS s_from,
           least(f + CAST((k + 1) * n AS INTEGER), t) AS s_to
    FROM params, range(0, CAST(((t - f) + n - 1) // n AS BIGINT)) r(k)
),
queue AS (
    SELECT c.name, c.id, c.v,
           greatest(c."begin", s.s_from) AS "from",
           least(c."end", s.s_to) AS "to",
           CAST(((least(c."end", s.s_to) - greatest(c."begin", s.s_from)) + 1) * 86400 // c.agg_period AS BIGINT) AS "count",
           s.timeline_section,
           c.agg_period
    FROM catalog c, params p, sections s
    WHERE c.variable IN ('B12101') AND c.agg_code IN (2, 3) AND c.agg_period = 3600
      AND c."end" >= p.f AND c."begin" <= p.t
      AND c."begin" <= s.s_to AND c."end" >= s.s_from
)
SELECT * FROM queue WHERE "count" > 18000
