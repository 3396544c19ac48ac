-- Closest two centres of each set, by (distance, left, right).
WITH centres AS (SELECT DISTINCT set_name, center_id, x, y FROM center_sets WHERE isfinite(x) AND isfinite(y)),
p AS (SELECT a.set_name, a.center_id AS l, b.center_id AS r,
             sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) AS distance
      FROM centres a JOIN centres b ON a.set_name = b.set_name AND a.center_id < b.center_id),
q AS (SELECT *, row_number() OVER (PARTITION BY set_name ORDER BY distance, l, r) AS rn FROM p)
SELECT set_name, l AS "left", r AS "right", distance FROM q WHERE rn = 1
