WITH described AS (
    SELECT file_id, lower(regexp_extract_all(file_name, '\.([^.]*)$', 1)[1]) AS extension,
           octet_length(content) AS size_bytes,
           CASE
               WHEN starts_with(hex(content), hex('%PDF-')) THEN 'pdf'
               WHEN starts_with(hex(content), hex('PK')) THEN 'zip'
               WHEN starts_with(hex(content), hex('<')) THEN 'html'
               ELSE 'other'
           END AS kind,
           regexp_matches(right(hex(content), 2048), '^(..)*' || hex('%%EOF')) AS has_end
    FROM downloaded_files
)
SELECT * EXCLUDE (has_end),
       CASE
           WHEN size_bytes = 0 THEN 'empty'
           WHEN extension = 'crdownload' THEN 'unfinished'
           WHEN coalesce(extension, '') NOT IN ('pdf', 'html', 'htm', 'docx', 'xlsx')
               THEN 'unknown_extension'
           WHEN kind <> IF(extension = 'pdf', 'pdf', IF(extension LIKE 'htm%', 'html', 'zip'))
               THEN 'wrong_kind'
           WHEN kind = 'pdf' AND NOT has_end THEN 'truncated'
           ELSE 'ok'
       END AS verdict
FROM described
