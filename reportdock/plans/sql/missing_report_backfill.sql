-- uses: backlog_queue
WITH quotas AS (
    SELECT CAST(started_at AT TIME ZONE 'UTC' AS DATE) AS run_day,
           sum(greatest(download_count, 0)) AS quota
    FROM scrape_runs
    GROUP BY ALL
)
SELECT * EXCLUDE (place, has_pdf)
       REPLACE (country || '/' || snowflake_companyid || '/' || versionid || '.pdf' AS path_to_s3)
FROM backlog_queue
WHERE has_pdf AND place <= (SELECT arg_max(quota, run_day) FROM quotas)
