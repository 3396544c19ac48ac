-- Points of the current point files that have no bad line.
WITH cur AS (SELECT DISTINCT l.file_path, l.line_no, l.value FROM point_lines l
      JOIN (SELECT file_path, max(modified_at) AS m FROM point_lines GROUP BY file_path) v
        ON l.file_path = v.file_path AND l.modified_at = v.m),
ln AS (SELECT *, CASE WHEN ends_with(value, chr(13)) THEN value[1:length(value) - 1] ELSE value END AS line FROM cur),
fl AS (SELECT *, trim(string_split(line, ',')[1], ' ' || chr(9)) AS f0, trim(string_split(line, ',')[2], ' ' || chr(9)) AS f1 FROM ln),
nm AS (SELECT file_path, line_no, regexp_full_match(line, '[ \t]*') AS blank,
              CASE WHEN regexp_full_match(f0, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(f0 AS DOUBLE) END AS x,
              CASE WHEN regexp_full_match(f1, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(f1 AS DOUBLE) END AS y FROM fl),
kd AS (SELECT *, coalesce(isfinite(x) AND isfinite(y), false) AS good FROM nm)
SELECT file_path, line_no, x, y FROM kd
WHERE NOT blank AND file_path NOT IN (SELECT file_path FROM kd WHERE NOT blank AND NOT good)
