-- uses: named_files
WITH targets AS (
    SELECT DISTINCT versionid,
           country || '/' || snowflake_companyid || '/' || versionid || '.pdf' AS object_key
    FROM research_staging
    WHERE snowflake_companyid IS NOT NULL
)
SELECT object_key, file_id, octet_length(content) AS size_bytes, sha256(content) AS sha256,
       count(*) OVER (PARTITION BY object_key) AS copies
FROM targets JOIN named_files USING (versionid)
WHERE extension = 'pdf'
QUALIFY row_number() OVER (PARTITION BY object_key ORDER BY arrived_at DESC, file_id DESC) = 1
