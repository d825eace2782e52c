-- uses: listed_rows
WITH spans AS (
    SELECT run_id, broker_list, started_at,
           greatest(started_at, coalesce(
               finished_at, (SELECT max(captured_at) FROM listing_pages p WHERE p.run_id = r.run_id)
           )) AS ended_at
    FROM scrape_runs r
), seen AS (
    SELECT DISTINCT run_id, country, versionid FROM listed_rows
)
SELECT a.run_id AS run_a, b.run_id AS run_b,
       greatest(a.started_at, b.started_at) AS overlap_from,
       least(a.ended_at, b.ended_at) AS overlap_to,
       (
           SELECT count(*) FROM seen x JOIN seen y USING (country, versionid)
           WHERE x.run_id = a.run_id AND y.run_id = b.run_id
       ) AS shared_reports
FROM spans a JOIN spans b USING (broker_list)
WHERE a.run_id < b.run_id AND a.started_at <= b.ended_at AND b.started_at <= a.ended_at
