-- uses: page_grids, page_texts
-- Each page with its state and its header.
WITH headers AS (
    SELECT l.page_id, l.text AS header_label,
           regexp_replace(regexp_extract(c.text, '[^:]*$'), '^[\pZ\t-\r\x1c-\x1f\x85]+', '')
               AS header_value
    FROM page_texts l JOIN page_texts c USING (page_id, pos)
    WHERE l.field = 'label' AND c.field = 'criterion' AND l.text IN ('Watch Lists:', 'Geographies:')
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY pos) = 1
), empty_pages AS (
    SELECT page_id FROM page_texts
    WHERE field = 'wide' AND text = 'No results found. Please modify your search.'
)
SELECT page_id, run_id, country, page_no, captured_at, header_label, header_value, trs[-1] AS pager,
       CAST(captured_at AT TIME ZONE 'UTC' AS DATE) AS capture_day,
       CAST(greatest(len(trs) - 3, 0) AS INTEGER) AS row_count,
       CASE
           WHEN len(trs) > 3 THEN 'results'
           WHEN page_id IN (FROM empty_pages) THEN 'empty'
           ELSE 'unloaded'
       END AS state,
       CASE header_label
           WHEN 'Watch Lists:' THEN header_value <> country || ' Investible'
           WHEN 'Geographies:' THEN
               header_value NOT IN (country, 'Korea, South') AND country <> 'South Korea'
           ELSE false
       END AS misfiltered
FROM page_grids LEFT JOIN headers USING (page_id)
