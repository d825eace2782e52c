-- uses: screened_rows
SELECT run_id, country, page_id, pos, versionid,
       row_number() OVER (PARTITION BY run_id, country ORDER BY page_no, page_id, pos) AS place
FROM screened_rows
WHERE due
