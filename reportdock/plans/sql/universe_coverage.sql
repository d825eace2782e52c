-- uses: company_list_export
WITH research AS (
    FROM broker_research WHERE date_published BETWEEN DATE '2023-03-07' AND DATE '2024-03-06'
), leaders AS (
    SELECT country, snowflake_companyid, contributor AS top_contributor
    FROM research
    WHERE contributor IS NOT NULL
    GROUP BY country, snowflake_companyid, contributor
    QUALIFY 1 = row_number() OVER (
        PARTITION BY country, snowflake_companyid
        ORDER BY count(DISTINCT versionid) DESC, contributor
    )
)
SELECT country, snowflake_companyid, count(DISTINCT versionid) AS reports,
       count(DISTINCT contributor) AS brokers, max(date_published) AS last_date, top_contributor
FROM (SELECT DISTINCT country, snowflake_companyid FROM company_list_export)
LEFT JOIN research USING (country, snowflake_companyid)
LEFT JOIN leaders USING (country, snowflake_companyid)
WHERE country IS NOT NULL
GROUP BY ALL
