-- Point-file versions modified more than two days after the start of their date folder.
WITH v AS (SELECT file_path, modified_at, count(DISTINCT line_no) AS lines,
                  TRY_CAST(strptime(regexp_extract(file_path, 'landing/points/([0-9]{4}/[0-9]{2}/[0-9]{2})/', 1), '%Y/%m/%d') AS DATE) AS folder_date
           FROM point_lines GROUP BY file_path, modified_at)
SELECT file_path, modified_at, folder_date,
       epoch_us(modified_at - CAST(folder_date AS TIMESTAMP)) / 3600000000.0 AS delay_hours, lines
FROM v WHERE folder_date IS NOT NULL AND modified_at - CAST(folder_date AS TIMESTAMP) > INTERVAL 2 DAY
