-- uses: checked_pages, screened_rows, pdf_only_reports
WITH staged AS (
    SELECT page_id, pos, verdict, due, usable,
           row_number() OVER (
               PARTITION BY country, versionid, usable ORDER BY captured_at, page_id, pos
           ) AS sighting
    FROM (SELECT *, due AND versionid IN (FROM pdf_only_reports) AS usable FROM screened_rows)
)
SELECT capture_day, country, count(pos) AS listed,
       count(*) FILTER (verdict IN ('known', 'new')) AS eligible,
       count(*) FILTER (due) AS before_stop,
       count(*) FILTER (usable) AS with_document,
       count(*) FILTER (usable AND sighting = 1) AS added
FROM checked_pages LEFT JOIN staged USING (page_id)
GROUP BY ALL
