-- uses: named_files
SELECT versionid,
       CASE
           WHEN bool_or(extension LIKE 'htm%') THEN 'html'
           WHEN bool_or(extension = 'pdf') THEN 'pdf'
           WHEN count(file_id) > 0 THEN 'office'
           ELSE 'missing'
       END AS outcome,
       count(file_id) AS files,
       min(arrived_at) AS first_arrived_at
FROM (SELECT DISTINCT versionid FROM research_staging) LEFT JOIN named_files USING (versionid)
GROUP BY versionid
