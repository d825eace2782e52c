WITH months AS (
    SELECT contributor, CAST(date_trunc('month', date_published) AS DATE) AS month,
           count(DISTINCT (country, versionid)) AS expected,
           count(DISTINCT (country, versionid)) FILTER (known) AS loaded
    FROM research_staging
    LEFT JOIN (SELECT DISTINCT country, versionid, true AS known FROM broker_research)
        USING (country, versionid)
    WHERE contributor IS NOT NULL AND date_published IS NOT NULL
    GROUP BY ALL
)
SELECT *, loaded / expected AS loaded_share,
       CAST(sum(expected - loaded) OVER (PARTITION BY contributor ORDER BY month) AS BIGINT)
           AS missing_to_date
FROM months
