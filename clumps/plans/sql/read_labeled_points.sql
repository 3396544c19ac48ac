-- Good lines of the labelled-point files.
WITH ln AS (SELECT *, CASE WHEN ends_with(value, chr(13)) THEN value[1:length(value) - 1] ELSE value END AS line FROM label_lines),
sp AS (SELECT *, string_split(line, ',') AS parts FROM ln),
fl AS (SELECT *, trim(parts[1], ' ' || chr(9)) AS f0, trim(parts[2], ' ' || chr(9)) AS f1, trim(parts[3], ' ' || chr(9)) AS f2 FROM sp WHERE len(parts) >= 3),
nm AS (SELECT *,
              CASE WHEN regexp_full_match(f0, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(f0 AS DOUBLE) END AS px,
              CASE WHEN regexp_full_match(f1, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(f1 AS DOUBLE) END AS py,
              CASE WHEN regexp_full_match(f2, '[+-]?[0-9]+') THEN TRY_CAST(f2 AS BIGINT) END AS lab FROM fl),
good AS (SELECT file_path, line_no, px AS x, py AS y, lab AS cluster FROM nm
         WHERE isfinite(px) AND isfinite(py) AND lab IS NOT NULL AND NOT regexp_full_match(line, '[ \t]*'))
SELECT file_path, line_no, x, y, cluster FROM good
