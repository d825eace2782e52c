-- uses: backlog_queue, run_results
WITH slots AS (
    SELECT *, row_number() OVER (ORDER BY started_at, run_id, slot) AS place
    FROM (SELECT run_id, started_at, unnest(generate_series(1, remainder)) AS slot FROM run_results)
)
SELECT country, versionid, run_id, CAST(slot AS INTEGER) AS slot
FROM backlog_queue JOIN slots USING (place)
