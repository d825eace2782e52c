SELECT path_to_s3 AS object_key,
       IF(size_bytes IS NULL, 'missing_object', 'empty_object') AS problem,
       count(*) AS report_rows, size_bytes
FROM broker_research LEFT JOIN archive_objects ON object_key = path_to_s3
WHERE path_to_s3 IS NOT NULL AND coalesce(size_bytes, 0) = 0
GROUP BY ALL
UNION ALL
SELECT object_key, 'orphan_object', 0, size_bytes
FROM archive_objects ANTI JOIN broker_research ON object_key = path_to_s3
