-- uses: screened_rows
SELECT p.run_id, p.country, count(DISTINCT page_id) AS captures,
       min(p.page_no) FILTER (verdict = 'known') AS stop_page_no,
       arg_min(versionid, (p.page_no, page_id, pos)) FILTER (verdict = 'known') AS stop_versionid,
       count(DISTINCT versionid) FILTER (due) AS new_reports
FROM listing_pages p LEFT JOIN screened_rows USING (page_id)
GROUP BY ALL
