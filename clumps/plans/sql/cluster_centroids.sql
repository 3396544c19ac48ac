-- Size and mean of each current truth cluster.
WITH usable AS (SELECT DISTINCT point_id, dataset, x, y, captured_at FROM xy_points WHERE isfinite(x) AND isfinite(y)), cur AS (SELECT point_id, tagger, cluster, tagged_at, events FROM (
        SELECT *, row_number() OVER (PARTITION BY point_id, tagger ORDER BY tagged_at DESC) AS rn,
               count(DISTINCT tagged_at) OVER (PARTITION BY point_id, tagger) AS events
        FROM point_tags) WHERE rn = 1),
l AS (SELECT u.point_id, u.x, u.y, t.cluster FROM usable u JOIN cur t USING (point_id) WHERE t.tagger = 'truth' AND t.cluster IS NOT NULL)
SELECT cluster, count(*) AS size, avg(x) AS x, avg(y) AS y FROM l GROUP BY cluster
