-- uses: company_listings
WITH checked AS (
    SELECT country, snowflake_companyid, count(*) AS reports,
           CASE
               WHEN snowflake_companyid = -1 THEN 'no_company'
               WHEN EXISTS (
                   FROM company_listings c
                   WHERE c.snowflake_companyid = s.snowflake_companyid AND c.country = s.country
               ) THEN 'listed'
               WHEN snowflake_companyid IN (SELECT snowflake_companyid FROM company_listings)
                   THEN 'other_country'
               WHEN snowflake_companyid IN (SELECT snowflake_companyid FROM company_mapping)
                   THEN 'no_info'
               ELSE 'unmapped'
           END AS status
    FROM research_staging s
    WHERE snowflake_companyid IS NOT NULL
    GROUP BY country, snowflake_companyid
)
SELECT *, status IN ('no_company', 'listed') AS accepted FROM checked
