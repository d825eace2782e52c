-- Each page's visible markup and the rows of its grid. Grids with inner tables are not covered.
SELECT * EXCLUDE (html),
       regexp_replace(coalesce(html, ''), '<!--.*?-->|<script.*?</script>', '', 'gs') AS markup,
       regexp_extract(
           markup,
           '(?s)<table[^>]* id="_gridSection_Displaysection1__gV__gridView"[^>]*>(.*?)</table>',
           1
       ) AS grid,
       regexp_extract_all(grid, '(?s)<tr[\s>].*?</tr>') AS trs
FROM listing_pages
