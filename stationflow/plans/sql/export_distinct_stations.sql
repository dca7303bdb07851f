-- Distinct resolved stations, the smallest task kept.
WITH {{reports}}
SELECT id, name, network, lon, lat, height AS elevation, ident, task FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY task) AS rn FROM resolved
) WHERE rn = 1
