-- Catalogue (network, name) pairs shared by several stations.
SELECT network, name, CAST(count(*) AS BIGINT) AS n, list_sort(list(id)) AS ids
FROM station_catalog WHERE name IS NOT NULL GROUP BY network, name HAVING count(*) > 1
