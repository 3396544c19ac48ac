-- Copies of every coordinate pair that each delivery of a point file adds or removes.
WITH ln AS (SELECT DISTINCT file_path, modified_at, line_no, value,
                   CASE WHEN ends_with(value, chr(13)) THEN value[1:length(value) - 1] ELSE value END AS line FROM point_lines),
fl AS (SELECT *, trim(string_split(line, ',')[1], ' ' || chr(9)) AS f0, trim(string_split(line, ',')[2], ' ' || chr(9)) AS f1 FROM ln),
nm AS (SELECT file_path, modified_at,
              CASE WHEN regexp_full_match(f0, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(f0 AS DOUBLE) END + 0.0 AS x,
              CASE WHEN regexp_full_match(f1, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(f1 AS DOUBLE) END + 0.0 AS y FROM fl),
ct AS (SELECT file_path, modified_at, x, y, count(*) AS n FROM nm WHERE isfinite(x) AND isfinite(y) GROUP BY ALL),
dl AS (SELECT file_path, modified_at, lag(modified_at) OVER (PARTITION BY file_path ORDER BY modified_at) AS before
         FROM (SELECT DISTINCT file_path, modified_at FROM point_lines)),
ch AS (SELECT file_path, modified_at, x, y, n FROM ct
       UNION ALL SELECT dl.file_path, dl.modified_at, ct.x, ct.y, -ct.n FROM dl JOIN ct ON ct.file_path = dl.file_path AND ct.modified_at = dl.before)
SELECT file_path, modified_at, x, y, CAST(sum(n) AS BIGINT) AS change FROM ch GROUP BY ALL HAVING sum(n) <> 0
