-- Exact coordinate pairs seen more than once among a data set's usable points.
WITH usable AS (SELECT DISTINCT point_id, dataset, x, y, captured_at FROM xy_points WHERE isfinite(x) AND isfinite(y))
SELECT dataset, x + 0.0 AS x, y + 0.0 AS y, count(*) AS points, min(point_id) AS first_point_id
FROM usable GROUP BY dataset, x + 0.0, y + 0.0 HAVING count(*) > 1
