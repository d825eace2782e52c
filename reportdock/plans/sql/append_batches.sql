-- uses: batch_records
SELECT * EXCLUDE (run_id, written_at, sound) FROM batch_records WHERE sound
