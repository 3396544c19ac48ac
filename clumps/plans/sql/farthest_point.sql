-- Per truth cluster, the member farthest from its first representative (ties: largest point_id).
WITH usable AS (SELECT DISTINCT point_id, dataset, x, y, captured_at FROM xy_points WHERE isfinite(x) AND isfinite(y)), cur AS (SELECT point_id, tagger, cluster, tagged_at, events FROM (
        SELECT *, row_number() OVER (PARTITION BY point_id, tagger ORDER BY tagged_at DESC) AS rn,
               count(DISTINCT tagged_at) OVER (PARTITION BY point_id, tagger) AS events
        FROM point_tags) WHERE rn = 1),
l AS (SELECT u.point_id, u.x, u.y, t.cluster FROM usable u JOIN cur t USING (point_id) WHERE t.tagger = 'truth' AND t.cluster IS NOT NULL),
s AS (SELECT cluster, x AS sx, y AS sy FROM (SELECT *, row_number() OVER (PARTITION BY cluster ORDER BY point_id DESC) AS rn FROM l) WHERE rn = 1),
d AS (SELECT l.*, sqrt((l.x - sx) * (l.x - sx) + (l.y - sy) * (l.y - sy)) AS distance FROM l JOIN s USING (cluster)),
r AS (SELECT *, row_number() OVER (PARTITION BY cluster ORDER BY distance DESC, point_id DESC) AS rn FROM d)
SELECT cluster, point_id, x, y, distance FROM r WHERE rn = 1 AND distance > 0
