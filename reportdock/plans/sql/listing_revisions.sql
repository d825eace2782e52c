-- uses: listed_rows
WITH sightings AS (
    SELECT *,
           row_number() OVER seen = 1
               OR headline IS DISTINCT FROM lag(headline) OVER seen
               OR report_type IS DISTINCT FROM lag(report_type) OVER seen
               OR pages IS DISTINCT FROM lag(pages) OVER seen AS changed
    FROM listed_rows
    WHERE complete AND NOT misfiltered
    WINDOW seen AS (PARTITION BY country, versionid ORDER BY captured_at, page_id, pos)
), numbered AS (
    SELECT *, CAST(count(*) FILTER (changed) OVER seen AS INTEGER) AS revision_no
    FROM sightings
    WINDOW seen AS (PARTITION BY country, versionid ORDER BY captured_at, page_id, pos)
), revisions AS (
    SELECT country, versionid, revision_no, headline, report_type, pages, count(*) AS sightings,
           min(captured_at) AS valid_from
    FROM numbered
    GROUP BY ALL
)
SELECT *, lead(valid_from) OVER (PARTITION BY country, versionid ORDER BY revision_no) AS valid_to
FROM revisions
