SELECT listingcountry AS country, ciqticker, snowflake_companyid, companyid
FROM companyinfo JOIN company_mapping USING (companyid)
WHERE price_active AND companytype = 'nonfin' AND NOT regexp_matches(ciqticker, '(?s)^D.CIQ')
  AND snowflake_companyid IS NOT NULL
