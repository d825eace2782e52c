-- uses: checked_pages, listed_rows
SELECT time_bucket(INTERVAL 1 HOUR, p.captured_at, 'UTC') AS hour_start, p.country,
       count(DISTINCT page_id) AS captures,
       count(DISTINCT page_id) FILTER (p.misfiltered) AS misfiltered_pages,
       count(pos) AS grid_rows,
       count(DISTINCT versionid) AS reports
FROM checked_pages p LEFT JOIN listed_rows USING (page_id)
GROUP BY ALL
