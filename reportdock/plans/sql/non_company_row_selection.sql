-- uses: listed_rows
SELECT page_id, pos, country, versionid
FROM listed_rows
WHERE company = '' AND contributor <> 'Citigroup Inc'
