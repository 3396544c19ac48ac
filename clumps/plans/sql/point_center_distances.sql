-- Distance from every usable point to every usable grid25 centre.
WITH usable AS (SELECT DISTINCT point_id, dataset, x, y, captured_at FROM xy_points WHERE isfinite(x) AND isfinite(y)), centres AS (SELECT DISTINCT set_name, center_id, x, y FROM center_sets WHERE isfinite(x) AND isfinite(y))
SELECT u.point_id, c.center_id, (u.x - c.x) * (u.x - c.x) + (u.y - c.y) * (u.y - c.y) AS d2,
       sqrt((u.x - c.x) * (u.x - c.x) + (u.y - c.y) * (u.y - c.y)) AS distance
FROM usable u, centres c WHERE c.set_name = 'grid25'
