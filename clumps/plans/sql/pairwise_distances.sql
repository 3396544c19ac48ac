-- Distance between every two usable centres of each set.
WITH centres AS (SELECT DISTINCT set_name, center_id, x, y FROM center_sets WHERE isfinite(x) AND isfinite(y))
SELECT a.set_name, a.center_id AS "left", b.center_id AS "right",
       sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) AS distance
FROM centres a JOIN centres b ON a.set_name = b.set_name AND a.center_id < b.center_id
