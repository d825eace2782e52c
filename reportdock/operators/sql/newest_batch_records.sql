-- uses: batch_records
SELECT * EXCLUDE (batch_id, run_id, written_at, record_no, sound), batch_id
FROM batch_records
WHERE sound
QUALIFY rank() OVER (PARTITION BY country, versionid ORDER BY written_at DESC, batch_id DESC) = 1
