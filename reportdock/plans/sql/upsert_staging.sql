SELECT *, 'kept' AS origin
FROM broker_research ANTI JOIN research_staging USING (country, versionid)
UNION ALL
SELECT * REPLACE (
           country || '/' || snowflake_companyid || '/' || versionid || '.pdf' AS path_to_s3
       ),
       IF(
           (country, versionid) IN (SELECT country, versionid FROM broker_research),
           'updated',
           'inserted'
       )
FROM research_staging
