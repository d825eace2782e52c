-- uses: listed_rows, pdf_only_reports
SELECT contributor, analyst, date_published, t.snowflake_companyid, t.country, headline,
       report_type, pages, versionid,
       t.country || '/' || t.snowflake_companyid || '/' || versionid || '.pdf' AS path_to_s3
FROM company_track t
JOIN listed_rows r ON r.country = t.country AND r.company = t.company_name
SEMI JOIN pdf_only_reports USING (versionid)
WHERE t.snowflake_companyid IS NOT NULL AND complete AND contributor <> 'Citigroup Inc'
QUALIFY 1 = row_number() OVER (
    PARTITION BY t.country, t.snowflake_companyid, versionid ORDER BY captured_at, page_id, pos
)
