WITH wanted AS (
    SELECT *
    FROM research_staging ANTI JOIN broker_research USING (snowflake_companyid, versionid)
    WHERE date_published >= DATE '2022-01-01'
      AND contributor <> 'Hesdorek Markets'
      AND versionid NOT IN (897914408, 1054671450, 1054663014)
), ties AS (
    SELECT snowflake_companyid, listingcountry AS country
    FROM company_mapping JOIN companyinfo USING (companyid)
)
SELECT * FROM wanted WHERE snowflake_companyid = -1
UNION ALL
SELECT * FROM wanted JOIN ties USING (snowflake_companyid, country) WHERE snowflake_companyid <> -1
