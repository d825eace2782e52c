-- uses: named_files
SELECT country || '/' || snowflake_companyid || '/' || versionid || '.pdf' AS object_key, file_id,
       octet_length(content) AS size_bytes, sha256(content) AS sha256
FROM (SELECT DISTINCT country, snowflake_companyid, versionid FROM broker_research)
JOIN named_files USING (versionid)
WHERE snowflake_companyid IS NOT NULL AND extension = 'pdf'
QUALIFY row_number() OVER (PARTITION BY object_key ORDER BY arrived_at DESC, file_id DESC) = 1
