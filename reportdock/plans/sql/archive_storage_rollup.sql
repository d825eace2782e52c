WITH keyed AS (
    SELECT *, regexp_full_match(object_key, '[^/]+/(-1|[0-9]{1,18})/[^/]+\.pdf') AS regular,
           string_split(object_key, '/') AS parts
    FROM archive_objects
), levelled AS (
    SELECT 'company' AS level, parts[1] AS country, CAST(parts[2] AS BIGINT) AS company, *
    FROM keyed WHERE regular
    UNION ALL SELECT 'country', parts[1], NULL, * FROM keyed WHERE regular
    UNION ALL SELECT 'irregular', NULL, NULL, * FROM keyed WHERE NOT regular
    UNION ALL SELECT 'all', NULL, NULL, * FROM keyed
)
SELECT level, country, company AS snowflake_companyid, count(*) AS objects,
       CAST(sum(size_bytes) AS BIGINT) AS total_bytes, max(last_modified) AS last_modified
FROM levelled
GROUP BY ALL
