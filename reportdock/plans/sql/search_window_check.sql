-- uses: checked_pages, listed_rows
SELECT run_id, country, window_to - 2 AS window_from, window_to,
       count(pos) FILTER (listed_date BETWEEN window_to - 2 AND window_to) AS rows_inside,
       count(pos) FILTER (listed_date < window_to - 2) AS rows_before,
       count(pos) FILTER (listed_date > window_to) AS rows_after,
       count(pos) FILTER (listed_date IS NULL) AS rows_undated
FROM (SELECT run_id, country, min(capture_day) AS window_to FROM checked_pages GROUP BY ALL)
LEFT JOIN listed_rows USING (run_id, country)
GROUP BY run_id, country, window_to
