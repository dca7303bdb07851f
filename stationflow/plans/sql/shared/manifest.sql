-- The extract that `params` describes, resumed against the ledger and packed first-fit: `packed` and `manifest`.
decoded AS (
    SELECT station, variable AS v,
           TRY_CAST(substr("begin", 1, 10) AS DATE) AS "begin",
           TRY_CAST(substr("end", 1, 10) AS DATE) AS "end",
           TRY_CAST(CASE WHEN regexp_matches(variable, '(\d),0,(\d+)/([^,]+),([^,]+),([^,]+),([^,]+)/(.*)') THEN regexp_extract(variable, '(\d),0,(\d+)/([^,]+),([^,]+),([^,]+),([^,]+)/(.*)', 1) END AS INTEGER) AS agg_code,
           TRY_CAST(CASE WHEN regexp_matches(variable, '(\d),0,(\d+)/([^,]+),([^,]+),([^,]+),([^,]+)/(.*)') THEN regexp_extract(variable, '(\d),0,(\d+)/([^,]+),([^,]+),([^,]+),([^,]+)/(.*)', 2) END AS INTEGER) AS agg_period,
           CASE WHEN regexp_matches(variable, '(\d),0,(\d+)/([^,]+),([^,]+),([^,]+),([^,]+)/(.*)') THEN regexp_extract(variable, '(\d),0,(\d+)/([^,]+),([^,]+),([^,]+),([^,]+)/(.*)', 7) END AS variable
    FROM series_catalog
),
catalog AS (
    SELECT s.id, s.name, d.v, d."begin", d."end", d.agg_code, d.agg_period, d.variable
    FROM station_catalog s JOIN decoded d ON s.id = d.station
),
sections AS (
    SELECT CAST(k AS INTEGER) AS timeline_section, f + CAST(k * n AS INTEGER) AS s_from,
           least(f + CAST((k + 1) * n AS INTEGER), t) AS s_to
    FROM params, range(0, CAST(((t - f) + n - 1) // n AS BIGINT)) r(k)
),
queue AS (
    SELECT c.name, c.id, c.v, greatest(c."begin", s.s_from) AS "from", least(c."end", s.s_to) AS "to",
           CAST(((least(c."end", s.s_to) - greatest(c."begin", s.s_from)) + 1) * 86400 // c.agg_period AS BIGINT) AS "count",
           s.timeline_section, c.agg_period
    FROM catalog c, params p, sections s
    WHERE c.variable = p.variable AND list_contains(p.kinds, c.agg_code) AND c.agg_period = p.period
      AND c."end" >= p.f AND c."begin" <= p.t AND c."begin" <= s.s_to AND c."end" >= s.s_from
),
invalid AS (
    SELECT unnest(regexp_extract_all(text, '[a-f0-9]{8}-[a-f0-9]{4}-[a-f0-9]{4}-[a-f0-9]{4}-[a-f0-9]{12}')) AS task_id
    FROM task_notes WHERE file = 'task_scartati.txt'
),
valid AS (SELECT l.* FROM request_ledger l WHERE NOT EXISTS (SELECT 1 FROM invalid i WHERE i.task_id = l.task_id)),
ranked AS (
    SELECT q.*, row_number() OVER (ORDER BY "count" DESC, timeline_section DESC, id, v) AS rank
    FROM queue q
    WHERE NOT EXISTS (SELECT 1 FROM valid l WHERE l.id = q.id AND l.v = q.v AND l.timeline_section = q.timeline_section)
),
items AS (
    SELECT r.*, row_number() OVER (PARTITION BY timeline_section, agg_period, v ORDER BY rank) AS k,
           regexp_replace(lower(coalesce(name, '')), '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g') AS fold,
           CAST("from" - DATE '1970-01-01' AS BIGINT) AS d_from, CAST("to" - DATE '1970-01-01' AS BIGINT) AS d_to
    FROM ranked r WHERE "count" <= 18000
),
pack AS (
    SELECT timeline_section, agg_period, v, CAST(0 AS BIGINT) AS k,
           CAST([] AS STRUCT(lo BIGINT, hi BIGINT, n BIGINT, p BIGINT, names VARCHAR[])[]) AS batches,
           CAST(NULL AS VARCHAR) AS id, CAST(NULL AS INTEGER) AS batch_no, CAST(NULL AS INTEGER) AS position
    FROM (SELECT DISTINCT timeline_section, agg_period, v FROM items)
    UNION ALL
    SELECT timeline_section, agg_period, v, k,
           CASE WHEN coalesce(chosen, 0) = 0
                THEN list_append(batches, {'lo': d_from, 'hi': d_to, 'n': 1, 'p': CAST(agg_period AS BIGINT), 'names': [fold]})
                ELSE list_transform(batches, lambda b, j: CASE WHEN j = chosen
                     THEN {'lo': least(b.lo, d_from), 'hi': greatest(b.hi, d_to), 'n': b.n + 1, 'p': least(b.p, agg_period),
                            'names': list_append(b.names, fold)} ELSE b END) END,
           id,
           CAST(CASE WHEN coalesce(chosen, 0) = 0 THEN len(batches) ELSE chosen - 1 END AS INTEGER),
           CAST(CASE WHEN coalesce(chosen, 0) = 0 THEN 0 ELSE batches[chosen].n END AS INTEGER)
    FROM (
        SELECT i.timeline_section, i.agg_period, i.v, i.k, i.id, i.fold, i.d_from, i.d_to, s.batches,
               list_position(list_transform(s.batches, lambda b:
                   NOT list_contains(b.names, i.fold)
                   AND (greatest(b.hi, i.d_to) - least(b.lo, i.d_from) + 1) * 86400 * (b.n + 1) // least(b.p, i.agg_period) <= 18000),
                   true) AS chosen
        FROM pack s JOIN items i
          ON i.timeline_section = s.timeline_section AND i.agg_period = s.agg_period AND i.v = s.v AND i.k = s.k + 1
    )
),
packed AS (
    SELECT i.name, i.id, i.v, i."from", i."to", i."count", i.timeline_section, i.agg_period, p.batch_no, p.position, i.rank
    FROM items i JOIN pack p
      ON p.timeline_section = i.timeline_section AND p.agg_period = i.agg_period AND p.v = i.v AND p.k = i.k
),
manifest AS (
    SELECT timeline_section, agg_period, v, batch_no,
           strftime(min("from") - INTERVAL 1 HOUR, '%Y-%m-%dT%H:%M:%SZ') AS begin_datetime,
           strftime(max("to") + INTERVAL 1 DAY, '%Y-%m-%dT%H:%M:%SZ') AS end_datetime,
           [v] AS variable,
           list(id ORDER BY position) AS station,
           'csv' AS fmt,
           CAST(count(*) AS INTEGER) AS n_items,
           CAST(((max("to") - min("from")) + 1) * 86400 * count(*) // min(agg_period) AS BIGINT) AS size,
           CAST(row_number() OVER (ORDER BY min(rank)) AS INTEGER) AS send_rank
    FROM packed GROUP BY timeline_section, agg_period, v, batch_no
)
