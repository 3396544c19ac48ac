-- Contingency of truth and analyst-7 current tags over usable points.
WITH usable AS (SELECT DISTINCT point_id, dataset, x, y, captured_at FROM xy_points WHERE isfinite(x) AND isfinite(y)), cur AS (SELECT point_id, tagger, cluster, tagged_at, events FROM (
        SELECT *, row_number() OVER (PARTITION BY point_id, tagger ORDER BY tagged_at DESC) AS rn,
               count(DISTINCT tagged_at) OVER (PARTITION BY point_id, tagger) AS events
        FROM point_tags) WHERE rn = 1),
a AS (SELECT point_id, cluster FROM cur WHERE tagger = 'truth' AND cluster IS NOT NULL),
b AS (SELECT point_id, cluster FROM cur WHERE tagger = 'analyst-7' AND cluster IS NOT NULL)
SELECT a.cluster AS cluster_a, b.cluster AS cluster_b, count(*) AS points
FROM usable u JOIN a USING (point_id) JOIN b USING (point_id) GROUP BY 1, 2
