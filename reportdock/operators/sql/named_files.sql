-- The downloads that are named after a report.
SELECT *,
       TRY_CAST(split_part(file_name, '.', 1) AS BIGINT) AS versionid,
       split_part(file_name, '.', 2) AS extension
FROM downloaded_files
WHERE file_name = versionid || '.' || extension
  AND extension IN ('pdf', 'html', 'htm', 'docx', 'xlsx')
