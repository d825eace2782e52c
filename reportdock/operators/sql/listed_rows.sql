-- uses: page_grids, page_texts, checked_pages
-- Each result row with its cells, its page and its record.
WITH cells AS (
    SELECT page_id, pos,
           max(text) FILTER (field = 'contributor-column') AS contributor,
           max(text) FILTER (field = 'analyst-column') AS analyst,
           max(text) FILTER (field = 'date-column') AS date_text,
           max(text) FILTER (field = 'company-column') AS company,
           max(text) FILTER (field = 'headline-column') AS headline,
           max(text) FILTER (field = 'doctype-column') AS report_type,
           max(text) FILTER (field = 'pages-column') AS pages_text,
           max(text) FILTER (field = 'docimg-column') AS docimg,
           max(text) FILTER (field = 'company-column link') AS company_link,
           max(text) FILTER (field = 'docimg-column link') AS document_link
    FROM (SELECT page_id, CAST(unnest(range(2, len(trs) - 1)) AS INTEGER) AS pos FROM page_grids)
    LEFT JOIN page_texts USING (page_id, pos)
    GROUP BY ALL
), parameters AS (
    SELECT *,
           '&' || regexp_extract(document_link, '^[^#?]*\?([^#]*)', 1) AS document_query,
           '&' || regexp_extract(company_link, '^[^#?]*\?([^#]*)', 1) AS company_query,
           url_decode(regexp_extract(document_query, '&versionId=([^&]+)', 1)) AS version_text,
           url_decode(regexp_extract(company_query, '&companyId=([^&]+)', 1)) AS company_text,
           regexp_replace(split_part(date_text, chr(10), 1), '[\pZ\t-\r\x1c-\x1f\x85]+', ' ', 'g')
               AS date_line
    FROM cells
), typed AS (
    SELECT *,
           CASE
               WHEN regexp_full_match(version_text, '[0-9]{1,18}') THEN CAST(version_text AS BIGINT)
           END AS versionid,
           CASE
               WHEN company = '' THEN -1
               WHEN regexp_full_match(company_text, '[0-9]{1,18}') THEN CAST(company_text AS BIGINT)
           END AS snowflake_companyid,
           CASE
               WHEN regexp_full_match(pages_text, '[0-9]{1,9}') THEN CAST(pages_text AS INTEGER)
           END AS pages,
           CASE
               WHEN regexp_full_match(date_line, '(?i)[a-z]{3} \d\d?, \d{4} \d\d?:\d\d? [ap]m')
               THEN CAST(try_strptime(date_line, '%b %d, %Y %I:%M %p') AS DATE)
           END AS listed_date
    FROM parameters
)
SELECT *,
       coalesce(listed_date, capture_day) AS date_published,
       country || '/' || snowflake_companyid || '/' || versionid || '.pdf' AS path_to_s3,
       (contributor || analyst || date_text || company || headline || report_type || pages_text
           || docimg || versionid || snowflake_companyid) IS NOT NULL AS complete
FROM typed JOIN checked_pages USING (page_id)
