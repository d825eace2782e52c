WITH RECURSIVE links AS (
    SELECT 'portal ' || snowflake_companyid AS a, 'firm ' || companyid AS b FROM company_mapping
    UNION
    SELECT 'firm ' || companyid, 'isin ' || nullif(isincode, '') FROM companyinfo
), reached AS (
    SELECT snowflake_companyid AS origin, 'portal ' || snowflake_companyid AS node
    FROM company_mapping
    UNION
    SELECT origin, b FROM reached JOIN (FROM links UNION SELECT b, a FROM links) ON a = node
), members AS (
    SELECT CAST(node[8:] AS BIGINT) AS snowflake_companyid, min(origin) AS group_id
    FROM reached
    WHERE node LIKE 'portal %'
    GROUP BY ALL
), totals AS (
    SELECT group_id, count(DISTINCT snowflake_companyid) AS group_size,
           count(DISTINCT versionid) AS group_reports
    FROM members LEFT JOIN broker_research USING (snowflake_companyid)
    GROUP BY ALL
)
SELECT * FROM members JOIN totals USING (group_id)
