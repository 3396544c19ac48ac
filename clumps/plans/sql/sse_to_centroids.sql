-- Within-cluster squared error of each tagger's current labelling.
WITH usable AS (SELECT DISTINCT point_id, dataset, x, y, captured_at FROM xy_points WHERE isfinite(x) AND isfinite(y)), cur AS (SELECT point_id, tagger, cluster, tagged_at, events FROM (
        SELECT *, row_number() OVER (PARTITION BY point_id, tagger ORDER BY tagged_at DESC) AS rn,
               count(DISTINCT tagged_at) OVER (PARTITION BY point_id, tagger) AS events
        FROM point_tags) WHERE rn = 1),
l AS (SELECT u.point_id, u.x, u.y, t.tagger, t.cluster FROM usable u JOIN cur t USING (point_id) WHERE t.cluster IS NOT NULL),
m AS (SELECT tagger, cluster, avg(x) AS mx, avg(y) AS my FROM l GROUP BY tagger, cluster)
SELECT tagger, count(DISTINCT cluster) AS clusters, count(*) AS points,
       sum((l.x - mx) * (l.x - mx) + (l.y - my) * (l.y - my)) AS sse
FROM l JOIN m USING (tagger, cluster) GROUP BY tagger
