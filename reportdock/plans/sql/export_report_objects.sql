-- uses: archive_documents
SELECT array_to_string(string_split(object_key, '/')[:-3], '/') AS country, count(*) AS objects,
       CAST(sum(size_bytes) AS BIGINT) AS total_bytes
FROM archive_documents
GROUP BY ALL
