-- uses: listed_rows
SELECT contributor, analyst, date_published, snowflake_companyid, country, headline, report_type,
       pages, versionid, document_link AS path_to_s3
FROM listed_rows ANTI JOIN research_staging USING (country, versionid)
WHERE complete AND NOT misfiltered
QUALIFY row_number() OVER (PARTITION BY country, versionid ORDER BY captured_at, page_id, pos) = 1
