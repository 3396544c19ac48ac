-- Hash sample (fraction 0.002, seed 1) of the usable points.
WITH usable AS (SELECT DISTINCT point_id, dataset, x, y, captured_at FROM xy_points WHERE isfinite(x) AND isfinite(y))
SELECT point_id, dataset, x, y FROM usable WHERE ('0x' || substr(md5('1:' || CAST(point_id AS VARCHAR)), 1, 8))::BIGINT < 0.002 * 4294967296
