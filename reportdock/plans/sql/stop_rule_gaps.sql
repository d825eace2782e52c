-- uses: screened_rows
SELECT country, versionid, count(*) AS sightings, min(captured_at) AS first_seen_at,
       EXISTS (
           FROM research_staging s WHERE s.country = r.country AND s.versionid = r.versionid
       ) AS staged
FROM screened_rows r
WHERE verdict = 'new'
GROUP BY country, versionid
HAVING NOT bool_or(due)
