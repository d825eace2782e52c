WITH active_days AS (
    SELECT contributor, date_published,
           lead(date_published) OVER (PARTITION BY contributor ORDER BY date_published) AS next_day
    FROM (SELECT DISTINCT contributor, date_published FROM broker_research)
    WHERE contributor IS NOT NULL AND date_published IS NOT NULL
), gaps AS (
    SELECT contributor, date_published + 1 AS gap_from, next_day IS NULL AS is_open,
           coalesce(next_day - 1, (SELECT max(date_published) FROM broker_research)) AS gap_to
    FROM active_days
)
SELECT contributor, gap_from, gap_to, CAST(gap_to - gap_from + 1 AS INTEGER) AS gap_days, is_open,
       (
           SELECT count(DISTINCT (country, versionid)) FROM research_staging s
           WHERE s.contributor = g.contributor AND s.date_published BETWEEN gap_from AND gap_to
       ) AS staged_reports
FROM gaps g
WHERE gap_days >= 28
