-- K-means cost of every centre set over the usable points.
WITH usable AS (SELECT DISTINCT point_id, dataset, x, y, captured_at FROM xy_points WHERE isfinite(x) AND isfinite(y)), centres AS (SELECT DISTINCT set_name, center_id, x, y FROM center_sets WHERE isfinite(x) AND isfinite(y)),
d AS (SELECT c.set_name, u.point_id, min((u.x - c.x) * (u.x - c.x) + (u.y - c.y) * (u.y - c.y)) AS d2
      FROM usable u, centres c GROUP BY c.set_name, u.point_id),
n AS (SELECT set_name, count(*) AS centers FROM centres GROUP BY set_name)
SELECT d.set_name, n.centers, count(*) AS points, sum(d2) AS cost FROM d JOIN n USING (set_name) GROUP BY d.set_name, n.centers
