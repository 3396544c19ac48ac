-- Current tag per point and tagger, for points present in the point table.
WITH cur AS (SELECT point_id, tagger, cluster, tagged_at, events FROM (
        SELECT *, row_number() OVER (PARTITION BY point_id, tagger ORDER BY tagged_at DESC) AS rn,
               count(DISTINCT tagged_at) OVER (PARTITION BY point_id, tagger) AS events
        FROM point_tags) WHERE rn = 1)
SELECT point_id, tagger, cluster, tagged_at, events FROM cur
WHERE point_id IN (SELECT point_id FROM xy_points)
