-- uses: checked_pages, listed_rows
WITH listings AS (
    SELECT run_id, country, count(*) AS captures,
           max(greatest(
               page_no,
               list_max(CAST(regexp_extract_all(pager, 'Page\$(\d{1,9})\D', 1) AS INTEGER[]))
           )) AS last_page
    FROM checked_pages
    GROUP BY ALL
), absent AS (
    SELECT run_id, country, count(*) AS missing_pages, min(page_no) AS first_missing
    FROM (SELECT run_id, country, unnest(generate_series(1, last_page)) AS page_no FROM listings)
    ANTI JOIN (FROM checked_pages WHERE state <> 'unloaded') USING (run_id, country, page_no)
    GROUP BY ALL
), repeats AS (
    SELECT run_id, country, count(versionid) AS repeated_reports
    FROM (
        SELECT run_id, country, versionid FROM listed_rows
        GROUP BY ALL HAVING count(DISTINCT page_no) > 1
    )
    GROUP BY ALL
)
SELECT run_id, country, captures, last_page,
       CAST(coalesce(missing_pages, 0) AS INTEGER) AS missing_pages,
       CAST(first_missing AS INTEGER) AS first_missing,
       coalesce(repeated_reports, 0) AS repeated_reports
FROM listings LEFT JOIN absent USING (run_id, country) LEFT JOIN repeats USING (run_id, country)
