-- Nearest centre of set grid25 for every usable point (ties: smallest center_id).
WITH usable AS (SELECT DISTINCT point_id, dataset, x, y, captured_at FROM xy_points WHERE isfinite(x) AND isfinite(y)), centres AS (SELECT DISTINCT set_name, center_id, x, y FROM center_sets WHERE isfinite(x) AND isfinite(y)),
d AS (SELECT u.point_id, c.center_id, (u.x - c.x) * (u.x - c.x) + (u.y - c.y) * (u.y - c.y) AS d2
      FROM usable u, centres c WHERE c.set_name = 'grid25'),
r AS (SELECT *, row_number() OVER (PARTITION BY point_id ORDER BY d2, center_id) AS rn FROM d)
SELECT point_id, center_id, d2 FROM r WHERE rn = 1
