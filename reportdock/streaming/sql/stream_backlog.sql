-- uses: missing_backlog
SELECT DISTINCT country, snowflake_companyid, versionid,
       country || '/' || snowflake_companyid || '/' || versionid || '.pdf' AS object_key
FROM missing_backlog
