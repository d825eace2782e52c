-- uses: target_compaction
WITH staged AS (
    SELECT *
    FROM research_staging
    QUALIFY 1 = row_number() OVER (
        PARTITION BY country, versionid
        ORDER BY date_published DESC, contributor DESC, analyst DESC, snowflake_companyid DESC,
                 headline DESC, report_type DESC, pages DESC
    )
), compared AS (
    SELECT country, versionid,
           CASE
               WHEN b.versionid IS NULL THEN 'only_staged'
               WHEN s.versionid IS NULL THEN 'only_loaded'
               ELSE 'differs'
           END AS status,
           CASE WHEN status = 'differs' THEN concat_ws(
               ',',
               IF(s.contributor IS DISTINCT FROM b.contributor, 'contributor', NULL),
               IF(s.analyst IS DISTINCT FROM b.analyst, 'analyst', NULL),
               IF(s.date_published IS DISTINCT FROM b.date_published, 'date_published', NULL),
               IF(s.snowflake_companyid IS DISTINCT FROM b.snowflake_companyid,
                  'snowflake_companyid', NULL),
               IF(s.headline IS DISTINCT FROM b.headline, 'headline', NULL),
               IF(s.report_type IS DISTINCT FROM b.report_type, 'report_type', NULL),
               IF(s.pages IS DISTINCT FROM b.pages, 'pages', NULL)
           ) END AS changed_columns
    FROM staged s FULL JOIN target_compaction b USING (country, versionid)
)
SELECT * FROM compared WHERE changed_columns IS DISTINCT FROM ''
