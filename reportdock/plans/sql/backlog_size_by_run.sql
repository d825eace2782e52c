-- uses: run_lists, open_rows
SELECT run_id, count(versionid) AS backlog_rows, min(date_published) AS oldest_date
FROM run_lists
LEFT JOIN open_rows ON date_published >= start_date AND NOT list_contains(brokers, contributor)
GROUP BY run_id
