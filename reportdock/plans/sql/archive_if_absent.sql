-- uses: named_files
WITH candidates AS (
    SELECT country || '/' || snowflake_companyid || '/' || versionid || '.pdf' AS object_key,
           octet_length(content) AS size_bytes, arrived_at
    FROM (SELECT DISTINCT country, snowflake_companyid, versionid FROM research_staging)
    JOIN named_files USING (versionid)
    WHERE snowflake_companyid IS NOT NULL AND extension = 'pdf'
    QUALIFY row_number() OVER (PARTITION BY object_key ORDER BY arrived_at, file_id) = 1
)
SELECT *, false AS added FROM archive_objects
UNION ALL
SELECT *, true FROM candidates ANTI JOIN archive_objects USING (object_key)
