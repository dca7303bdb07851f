-- Series rows with an undecodable code or an uncatalogued station.
SELECT station, variable, "begin", "end", 'bad_code' AS reason FROM series_catalog
WHERE TRY_CAST(CASE WHEN regexp_matches(variable, '(\d),0,(\d+)/([^,]+),([^,]+),([^,]+),([^,]+)/(.*)') THEN regexp_extract(variable, '(\d),0,(\d+)/([^,]+),([^,]+),([^,]+),([^,]+)/(.*)', 1) END AS INTEGER) IS NULL
UNION ALL
SELECT station, variable, "begin", "end", 'unknown_station' FROM series_catalog r
WHERE NOT EXISTS (SELECT 1 FROM station_catalog s WHERE s.id = r.station)
