-- uses: backlog_queue
SELECT country,
       CASE
           WHEN age <= 7 THEN 'week' WHEN age <= 30 THEN 'month' WHEN age <= 365 THEN 'year'
           ELSE 'older'
       END AS age_band,
       count(*) AS reports,
       CAST(sum(coalesce(pages, 0)) AS BIGINT) AS total_pages,
       count(*) FILTER (has_pdf) AS ready,
       min(date_published) AS oldest_date
FROM (SELECT *, DATE '2024-03-06' - date_published AS age FROM backlog_queue)
GROUP BY ALL
