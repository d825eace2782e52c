WITH audited AS (
    SELECT snowflake_companyid,
           count(DISTINCT row_no) AS mapping_rows,
           count(DISTINCT m.companyid) AS companies,
           count(DISTINCT m.companyid) FILTER (c.companyid IS NULL) AS dangling,
           count(DISTINCT listingcountry) AS countries
    FROM (SELECT *, row_number() OVER () AS row_no FROM company_mapping) m
    LEFT JOIN companyinfo c ON c.companyid = m.companyid
    WHERE snowflake_companyid IS NOT NULL
    GROUP BY ALL
)
SELECT *,
       (SELECT count(*) FROM research_staging s WHERE s.snowflake_companyid = a.snowflake_companyid)
           AS staged_rows
FROM audited a
WHERE NOT (mapping_rows = 1 AND countries = 1)
