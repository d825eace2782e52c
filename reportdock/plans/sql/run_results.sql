-- uses: run_lists, daily_listing_ingest
-- Each run with the reports that its listings yield and the quota that they leave.
SELECT r.*,
       coalesce(listed, 0) AS reports,
       IF(finished_at IS NULL, 0, greatest(coalesce(download_count, 0) - reports, 0)) AS remainder
FROM run_lists r
LEFT JOIN (SELECT run_id, count(*) AS listed FROM daily_listing_ingest GROUP BY ALL) USING (run_id)
