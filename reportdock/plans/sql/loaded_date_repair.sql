-- uses: listed_rows
WITH true_dates AS (
    SELECT country, versionid, arg_max(listed_date, (captured_at, page_id, pos)) AS new_date
    FROM listed_rows
    WHERE complete AND NOT misfiltered AND listed_date IS NOT NULL
    GROUP BY ALL
)
SELECT country, versionid, date_published AS old_date, new_date
FROM broker_research JOIN true_dates USING (country, versionid)
WHERE date_published IS DISTINCT FROM new_date
