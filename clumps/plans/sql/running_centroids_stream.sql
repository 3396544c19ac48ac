-- Points, mean and squared error to the mean of the points nearest to each grid25 centre.
WITH usable AS (SELECT DISTINCT point_id, dataset, x, y, captured_at FROM xy_points WHERE isfinite(x) AND isfinite(y)), centres AS (SELECT DISTINCT set_name, center_id, x, y FROM center_sets WHERE isfinite(x) AND isfinite(y)),
d AS (SELECT u.point_id, u.x, u.y, c.center_id, (u.x - c.x) * (u.x - c.x) + (u.y - c.y) * (u.y - c.y) AS d2
      FROM usable u, centres c WHERE c.set_name = 'grid25'),
r AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY point_id ORDER BY d2, center_id) AS rn FROM d) WHERE rn = 1),
m AS (SELECT center_id, count(*) AS points, avg(x) AS mx, avg(y) AS my FROM r GROUP BY center_id)
SELECT center_id, points, mx AS x, my AS y, sum((r.x - mx) * (r.x - mx) + (r.y - my) * (r.y - my)) AS sse
FROM r JOIN m USING (center_id) GROUP BY center_id, points, mx, my
