-- Counting days of catalogued stations (`known`), what neighbours let expect (`expected`), and both (`checked`).
{{daily}}, known AS (
    SELECT * FROM counting WHERE id IN (SELECT id FROM station_catalog)
), placed AS (
    SELECT id, height, radians(lon / 1e6) AS x, radians(lat / 1e6) AS y FROM station_catalog
), near AS (
    SELECT a.id, b.id AS other, coalesce(b.height - a.height, 0) AS rise
    FROM placed a JOIN placed b ON a.id <> b.id
    WHERE 6371 * acos(least(1, sin(a.y) * sin(b.y) + cos(a.y) * cos(b.y) * cos(a.x - b.x))) <= 50
), expected AS (
    SELECT n.id, k.day, k.variable, median(k.value + 0.0065 * n.rise) AS expected, count(*) AS n_neighbours
    FROM near n JOIN known k ON k.id = n.other
    GROUP BY ALL
), checked AS (
    SELECT id, day, variable, value, expected, n_neighbours,
           n_neighbours >= 2 AND abs(value - expected) > 10 AS suspect
    FROM known JOIN expected USING (id, day, variable)
)
