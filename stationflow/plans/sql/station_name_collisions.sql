-- Folded station names with more than one exact spelling in the catalogue.
SELECT folded, CAST(count(*) AS BIGINT) AS n_stations, CAST(count(DISTINCT name) AS BIGINT) AS n_spellings,
       list_sort(list(DISTINCT name)) AS names, list_sort(list(id)) AS ids
FROM (
    SELECT id, name,
           regexp_replace(lower(name), '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g') AS folded
    FROM station_catalog WHERE name IS NOT NULL
) GROUP BY folded HAVING count(DISTINCT name) > 1
