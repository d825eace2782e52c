-- uses: listed_rows
SELECT t.country, company_name, count(pos) > 0 AS found, count(DISTINCT versionid) AS reports,
       max(listed_date) AS latest_date
FROM (SELECT DISTINCT country, company_name FROM company_track) t
LEFT JOIN listed_rows r ON r.country = t.country AND r.company = t.company_name
WHERE t.country IS NOT NULL AND company_name IS NOT NULL
GROUP BY ALL
