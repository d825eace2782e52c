-- uses: run_lists
WITH searches AS (
    SELECT run_id, unnest(countries) AS country,
           CAST(started_at AT TIME ZONE 'UTC' AS DATE) AS run_day
    FROM run_lists
)
SELECT run_id, r.country, count(DISTINCT s.versionid) AS expected,
       count(DISTINCT b.versionid) AS loaded,
       EXISTS (FROM listing_pages p WHERE p.run_id = r.run_id AND p.country = r.country) AS searched
FROM searches r
LEFT JOIN research_staging s
    ON s.country = r.country AND s.date_published BETWEEN run_day - 2 AND run_day
LEFT JOIN (SELECT DISTINCT country, versionid FROM broker_research) b
    ON b.country = s.country AND b.versionid = s.versionid
WHERE r.country <> 'Missing'
GROUP BY run_id, r.country
