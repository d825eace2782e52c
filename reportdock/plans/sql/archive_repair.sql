WITH objects AS (
    SELECT *, regexp_replace(object_key, '/[^/]*(/[^/]*)$', '/*\1') AS any_company
    FROM archive_objects WHERE size_bytes > 0
), paths AS (
    SELECT country, versionid, concat(country, '/', snowflake_companyid, '/', versionid, '.pdf') AS path,
           count(*) FILTER (
               path_to_s3 IS DISTINCT FROM
               concat(country, '/', snowflake_companyid, '/', versionid, '.pdf')
           ) AS wrong_rows
    FROM broker_research WHERE snowflake_companyid IS NOT NULL
    GROUP BY country, snowflake_companyid, versionid
), options AS (
    SELECT *, path IN (SELECT object_key FROM objects) AS in_place,
           (SELECT first(object_key ORDER BY last_modified DESC, object_key DESC) FROM objects
            WHERE any_company = concat(p.country, '/*/', p.versionid, '.pdf')) AS misfiled,
           (SELECT first(file_id ORDER BY arrived_at DESC, file_id DESC) FROM downloaded_files
            WHERE file_name = concat(p.versionid, '.pdf') AND octet_length(content) > 0) AS download,
           (SELECT min(path_to_s3) FROM research_staging s
            WHERE s.country = p.country AND s.versionid = p.versionid) AS link
    FROM paths p
)
SELECT path AS object_key, wrong_rows,
       CASE WHEN in_place THEN 'relink' WHEN misfiled IS NOT NULL THEN 'copy'
            WHEN download IS NOT NULL THEN 'restore' WHEN link IS NOT NULL THEN 'refetch'
            ELSE 'lost' END AS action,
       CASE action WHEN 'copy' THEN misfiled WHEN 'restore' THEN concat(versionid, '.pdf')
                   WHEN 'refetch' THEN link END AS source,
       CASE action WHEN 'restore' THEN download END AS file_id
FROM options
WHERE wrong_rows > 0 OR NOT in_place
