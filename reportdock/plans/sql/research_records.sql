-- uses: listed_rows
SELECT page_id, pos,
       contributor, analyst, date_published, snowflake_companyid, country, headline, report_type,
       pages, versionid, path_to_s3, listed_date IS NULL AS date_defaulted
FROM listed_rows
WHERE complete
