-- Points, squared error and mean of the points nearest to each centre of set main6.
WITH usable AS (SELECT DISTINCT point_id, dataset, x, y, captured_at FROM xy_points WHERE isfinite(x) AND isfinite(y)), centres AS (SELECT DISTINCT set_name, center_id, x, y FROM center_sets WHERE isfinite(x) AND isfinite(y)),
m AS (SELECT center_id, x, y FROM centres WHERE set_name = 'main6'),
d AS (SELECT u.point_id, u.x, u.y, m.center_id, (u.x - m.x) * (u.x - m.x) + (u.y - m.y) * (u.y - m.y) AS d2 FROM usable u, m),
r AS (SELECT *, row_number() OVER (PARTITION BY point_id ORDER BY d2, center_id) AS rn FROM d),
s AS (SELECT center_id, count(*) AS points, sum(d2) AS sse, avg(x) AS x, avg(y) AS y FROM r WHERE rn = 1 GROUP BY center_id)
SELECT m.center_id, coalesce(s.points, 0) AS points, coalesce(s.sse, 0.0) AS sse, s.x, s.y FROM m LEFT JOIN s USING (center_id)
