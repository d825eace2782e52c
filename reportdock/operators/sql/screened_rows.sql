-- uses: listed_rows, company_listings
-- Each result row with its verdict, and whether it is eligible and above its listing's stop.
WITH checked AS (
    SELECT *,
           CASE
               WHEN misfiltered THEN 'misfiltered'
               WHEN NOT complete THEN 'incomplete'
               WHEN contributor = 'Citigroup Inc' THEN 'excluded_contributor'
               WHEN snowflake_companyid <> -1 AND NOT EXISTS (
                   FROM company_listings c
                   WHERE c.snowflake_companyid = r.snowflake_companyid AND c.country = r.country
               ) THEN 'outside_universe'
               WHEN NOT contains(document_link, 'formatType=4&') THEN 'wrong_format'
               WHEN coalesce(r.pages, 0) = 0 THEN 'bad_pages'
               WHEN EXISTS (
                   FROM broker_research b WHERE b.country = r.country AND b.versionid = r.versionid
               ) THEN 'known'
               ELSE 'new'
           END AS verdict
    FROM listed_rows r
)
SELECT *,
       verdict = 'new' AND NOT bool_or(verdict = 'known') OVER (
           PARTITION BY run_id, country ORDER BY page_no, page_id, pos
       ) AS due
FROM checked
