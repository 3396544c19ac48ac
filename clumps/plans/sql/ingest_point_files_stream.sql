-- Good lines of the current point-file versions as typed points.
WITH cur AS (SELECT DISTINCT l.file_path, l.modified_at, l.line_no, l.value FROM point_lines l
      JOIN (SELECT file_path, max(modified_at) AS m FROM point_lines GROUP BY file_path) v
        ON l.file_path = v.file_path AND l.modified_at = v.m),
ln AS (SELECT *, CASE WHEN ends_with(value, chr(13)) THEN value[1:length(value) - 1] ELSE value END AS line FROM cur),
sp AS (SELECT *, string_split(line, ',') AS parts FROM ln),
fl AS (SELECT *, trim(parts[1], ' ' || chr(9)) AS f0,
              CASE WHEN len(parts) >= 2 THEN trim(parts[2], ' ' || chr(9)) END AS f1 FROM sp),
nm AS (SELECT *,
              CASE WHEN regexp_full_match(f0, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(f0 AS DOUBLE) END AS px,
              CASE WHEN regexp_full_match(f1, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(f1 AS DOUBLE) END AS py,
              regexp_full_match(line, '[ \t]*') AS blank FROM fl),
kd AS (SELECT *, CASE WHEN blank THEN 'blank'
                      WHEN len(parts) >= 2 AND isfinite(px) AND isfinite(py) THEN 'good'
                      ELSE 'bad' END AS kind FROM nm)
SELECT file_path, line_no, modified_at, px AS x, py AS y FROM kd WHERE kind = 'good'
