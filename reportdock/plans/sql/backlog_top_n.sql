-- uses: backlog_queue
SELECT * EXCLUDE (place, has_pdf) FROM backlog_queue WHERE place <= 50
