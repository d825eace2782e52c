-- uses: batch_file_load, company_listings
WITH staged AS (
    SELECT 'given' AS stage, * FROM broker_research
    UNION ALL
    SELECT unnest(['loaded', 'purged']), * EXCLUDE (batch_id) FROM batch_file_load
), checked AS (
    SELECT s.*, c.country IS NOT NULL AS listed
    FROM staged s LEFT JOIN company_listings c USING (country, snowflake_companyid)
)
SELECT stage, country, count(*) AS report_rows, count(DISTINCT versionid) AS reports,
       count(*) FILTER (listed) AS listed_rows, sum(coalesce(pages, 0))::BIGINT AS total_pages,
       max(date_published) AS latest_date
FROM checked
WHERE stage <> 'purged' OR listed OR coalesce(snowflake_companyid, -1) = -1
GROUP BY stage, country
