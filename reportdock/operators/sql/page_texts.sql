-- uses: page_grids
-- Every text and link that is read from a page, decoded: one row per page, position and field.
WITH grid_cells AS (
    SELECT page_id, pos, unnest(tds) AS td, generate_subscripts(tds, 1) AS td_no
    FROM (
        SELECT page_id, pos, regexp_extract_all(tr, '(?s)<td[\s>].*?</td>') AS tds
        FROM (
            SELECT page_id, unnest(trs) AS tr, generate_subscripts(trs, 1) - 1 AS pos, len(trs) AS n
            FROM page_grids
        )
        WHERE pos BETWEEN 2 AND n - 2
    )
), named_cells AS (
    SELECT page_id, pos, token, arg_min(td, td_no) AS td
    FROM (
        SELECT *,
               unnest(string_split(regexp_extract(td, '^<td[^>]* class="([^"]*)"', 1), ' ')) token
        FROM grid_cells
    )
    GROUP BY ALL
), criteria AS (
    SELECT page_id, unnest(tds) AS td, generate_subscripts(tds, 1) AS pos
    FROM (
        SELECT page_id,
               regexp_extract_all(markup, '(?s)<td[^>]*[" ]cColHeaderRegularTxt[" ].*?</td>') AS tds
        FROM page_grids
    )
), raw AS (
    SELECT page_id, pos, token AS field, td AS markup FROM named_cells
    UNION ALL
    SELECT page_id, pos, token || ' link',
           regexp_extract_all(regexp_extract(td, '<a(\s[^>]*)?>'), ' href="([^"]*)"', 1)[1]
    FROM named_cells
    WHERE token IN ('company-column', 'docimg-column')
    UNION ALL
    SELECT page_id, pos, 'criterion', td FROM criteria
    UNION ALL
    SELECT page_id, pos, 'label', regexp_extract(td, '(?s)<span[^>]*[" ]cLabel[" ].*?</span>')
    FROM criteria
    UNION ALL
    SELECT page_id, 0, 'wide',
           unnest(regexp_extract_all(markup, '(?s)<td[^>]* colspan="16".*?</td>'))
    FROM page_grids
), decoded AS (
    SELECT page_id, pos, field, array_to_string([
        CASE
            WHEN piece = '&amp;' THEN '&'
            WHEN piece = '&lt;' THEN '<'
            WHEN piece = '&gt;' THEN '>'
            WHEN piece = '&quot;' THEN '"'
            WHEN piece = '&nbsp;' THEN chr(160)
            WHEN piece LIKE '&#%' THEN chr(CAST('0' || piece[3:-2] AS INTEGER))
            ELSE piece
        END
        FOR piece IN regexp_extract_all(
            regexp_replace(markup, '<[^>]*>', '', 'g'), '&#?\w+;|&|[^&]+'
        )
    ], '') AS text
    FROM raw
)
SELECT page_id, pos, field,
       CASE
           WHEN field LIKE '% link' THEN text
           ELSE regexp_replace(text, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g')
       END AS text
FROM decoded
