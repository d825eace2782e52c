-- uses: screened_rows, pdf_only_reports
SELECT contributor, analyst, date_published, snowflake_companyid, country, headline, report_type,
       pages, versionid, path_to_s3, run_id
FROM screened_rows SEMI JOIN pdf_only_reports USING (versionid)
WHERE due
QUALIFY row_number() OVER (PARTITION BY country, versionid ORDER BY captured_at, page_id, pos) = 1
