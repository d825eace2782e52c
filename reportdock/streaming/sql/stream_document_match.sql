-- uses: listed_rows, named_files
SELECT page_id, pos, r.versionid, file_id,
       (epoch_us(arrived_at) - epoch_us(captured_at)) // 1000 AS wait_ms
FROM listed_rows r
LEFT JOIN named_files f
    ON f.versionid = r.versionid AND f.run_id = r.run_id
    AND arrived_at BETWEEN captured_at AND captured_at + INTERVAL 120 SECOND
WHERE complete
