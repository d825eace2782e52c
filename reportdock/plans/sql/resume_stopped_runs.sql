-- uses: batch_records, screened_rows, pdf_only_reports
WITH stopped AS (
    SELECT run_id FROM scrape_runs WHERE finished_at IS NULL
), from_files AS (
    SELECT *, 'batch_file' AS origin
    FROM batch_records SEMI JOIN stopped USING (run_id)
    WHERE sound
    QUALIFY 1 = row_number() OVER (
        PARTITION BY country, versionid ORDER BY written_at DESC, batch_id DESC, record_no DESC
    )
), from_pages AS (
    SELECT *, 'listing' AS origin
    FROM screened_rows
    SEMI JOIN stopped USING (run_id)
    SEMI JOIN pdf_only_reports USING (versionid)
    ANTI JOIN from_files USING (country, versionid)
    WHERE verdict = 'new'
    QUALIFY 1 = row_number() OVER (
        PARTITION BY country, versionid ORDER BY captured_at, page_id, pos
    )
)
SELECT contributor, analyst, date_published, snowflake_companyid, country, headline, report_type,
       pages, versionid, path_to_s3, origin, run_id
FROM (FROM from_files UNION ALL BY NAME FROM from_pages)
