-- uses: company_listings
WITH tested AS (
    SELECT country, versionid,
           count(*) OVER (PARTITION BY country, versionid) > 1 AS repeated_key,
           contributor IS NULL OR contributor = '' AS no_contributor,
           contributor = 'Citigroup Inc' AS excluded_contributor,
           date_published IS NULL AS no_date,
           pages IS NULL OR pages < 1 AS bad_pages,
           snowflake_companyid IS DISTINCT FROM -1 AND c.country IS NULL AS outside_universe,
           (path_to_s3 = country || '/' || snowflake_companyid || '/' || versionid || '.pdf')
               IS NOT TRUE AS wrong_path
    FROM broker_research LEFT JOIN company_listings c USING (country, snowflake_companyid)
)
SELECT country, versionid, rule, count(*) AS bad_rows
FROM (UNPIVOT tested ON COLUMNS(* EXCLUDE (country, versionid)) INTO NAME rule VALUE broken)
WHERE broken
GROUP BY ALL
