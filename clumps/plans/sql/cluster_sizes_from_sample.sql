-- Nearest grid25 centre counts over the 1% hash sample, scaled up by the fraction.
WITH usable AS (SELECT DISTINCT point_id, dataset, x, y, captured_at FROM xy_points WHERE isfinite(x) AND isfinite(y)), centres AS (SELECT DISTINCT set_name, center_id, x, y FROM center_sets WHERE isfinite(x) AND isfinite(y)),
s AS (SELECT * FROM usable WHERE ('0x' || substr(md5('1:' || CAST(point_id AS VARCHAR)), 1, 8))::BIGINT < 0.01 * 4294967296),
d AS (SELECT s.point_id, c.center_id, (s.x - c.x) * (s.x - c.x) + (s.y - c.y) * (s.y - c.y) AS d2
      FROM s, centres c WHERE c.set_name = 'grid25'),
r AS (SELECT *, row_number() OVER (PARTITION BY point_id ORDER BY d2, center_id) AS rn FROM d)
SELECT center_id, count(*) AS sampled, count(*) / 0.01 AS estimate FROM r WHERE rn = 1 GROUP BY center_id
