-- uses: named_files
WITH links AS (
    SELECT DISTINCT versionid, path_to_s3,
           '&' || replace(regexp_extract(path_to_s3, '^[^#?]*\?([^#]*)', 1), '+', ' ') AS query
    FROM research_staging ANTI JOIN named_files USING (versionid)
    WHERE path_to_s3 IS NOT NULL
)
SELECT versionid, 'https://portal.example' || path_to_s3 || '#' AS url,
       url_decode(regexp_extract_all(query, '&versionId=([^&]+)', 1)[1]) AS link_version,
       url_decode(regexp_extract_all(query, '&formatType=([^&]+)', 1)[1]) AS link_format,
       link_version IS NOT DISTINCT FROM CAST(versionid AS VARCHAR) AS id_matches
FROM links
