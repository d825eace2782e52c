SELECT file_id, file_name, count(DISTINCT versionid) AS candidates,
       CASE WHEN candidates = 1 THEN min(versionid) || '.pdf' END AS new_name
FROM downloaded_files
JOIN research_staging
    ON file_name = nullif(regexp_replace(headline, '[<>:"/\\|?* ]', '', 'g'), '') || '.pdf'
GROUP BY file_id, file_name
