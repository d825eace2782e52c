-- The countries in which each portal id is listed.
SELECT DISTINCT snowflake_companyid, listingcountry AS country
FROM company_mapping JOIN companyinfo USING (companyid)
