-- uses: open_rows, named_files
-- One row per missing report, with its place in the queue.
WITH reports AS (
    SELECT *
    FROM open_rows
    WHERE date_published >= DATE '2022-01-01' AND contributor <> 'Hesdorek Markets'
    QUALIFY 1 = row_number() OVER (
        PARTITION BY country, versionid
        ORDER BY date_published DESC, contributor DESC, analyst DESC, snowflake_companyid DESC,
                 headline DESC, report_type DESC, pages DESC, path_to_s3 DESC
    )
)
SELECT *,
       row_number() OVER (ORDER BY date_published DESC, versionid DESC, country) AS place,
       versionid IN (SELECT versionid FROM named_files WHERE extension = 'pdf') AS has_pdf
FROM reports
