-- uses: screened_rows
SELECT page_id, pos, country, versionid, verdict FROM screened_rows
