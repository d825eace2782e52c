WITH runs AS (
    SELECT run_id, list(arrived_at ORDER BY arrived_at) AS arrivals
    FROM (
        SELECT run_id, file_name, min(arrived_at) AS arrived_at FROM downloaded_files GROUP BY ALL
    )
    GROUP BY run_id
)
SELECT run_id, len(arrivals) AS downloads,
       CAST(greatest(coalesce(download_count, 0), 0) AS BIGINT) + 5 AS allowed,
       arrivals[allowed + 1] AS exceeded_at
FROM runs JOIN scrape_runs USING (run_id)
