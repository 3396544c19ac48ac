-- Points and squared error per capture hour and nearest main6 centre.
WITH usable AS (SELECT DISTINCT point_id, dataset, x, y, captured_at FROM xy_points WHERE isfinite(x) AND isfinite(y)), centres AS (SELECT DISTINCT set_name, center_id, x, y FROM center_sets WHERE isfinite(x) AND isfinite(y)),
d AS (SELECT u.point_id, u.captured_at, c.center_id, (u.x - c.x) * (u.x - c.x) + (u.y - c.y) * (u.y - c.y) AS d2
      FROM usable u, centres c WHERE c.set_name = 'main6' AND u.captured_at IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY point_id ORDER BY d2, center_id) AS rn FROM d)
SELECT date_trunc('hour', captured_at) AS hour_start, center_id, count(*) AS points, sum(d2) AS sse
FROM r WHERE rn = 1 GROUP BY 1, 2
