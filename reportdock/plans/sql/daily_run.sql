-- uses: daily_listing_ingest, open_rows, run_results, named_files
WITH queue AS (
    SELECT *
    FROM open_rows ANTI JOIN daily_listing_ingest USING (snowflake_companyid, versionid)
    WHERE date_published >= DATE '2022-01-01' AND contributor <> 'Hesdorek Markets'
    QUALIFY 1 = row_number() OVER (
        PARTITION BY country, versionid
        ORDER BY date_published DESC, contributor DESC, analyst DESC, snowflake_companyid DESC,
                 headline DESC, report_type DESC, pages DESC
    )
), attempts AS (
    SELECT * REPLACE (
        country || '/' || snowflake_companyid || '/' || versionid || '.pdf' AS path_to_s3
    )
    FROM queue
    QUALIFY row_number() OVER (ORDER BY date_published DESC, versionid DESC, country)
        <= (SELECT sum(remainder) FROM run_results)
), phases AS (
    SELECT *, 'kept' AS origin, 0 AS phase FROM broker_research
    UNION ALL
    SELECT * EXCLUDE (run_id), 'listing', 1 FROM daily_listing_ingest
    UNION ALL
    SELECT *, 'backfill', 2
    FROM attempts SEMI JOIN (FROM named_files WHERE extension = 'pdf') USING (versionid)
)
SELECT * EXCLUDE (phase)
FROM phases
QUALIFY phase = max(phase) OVER (PARTITION BY country, versionid)
