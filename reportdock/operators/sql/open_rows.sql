-- uses: company_listings
-- Staged rows of the universe that are not loaded.
SELECT s.*
FROM research_staging s ANTI JOIN broker_research USING (snowflake_companyid, versionid)
WHERE contributor IS NOT NULL
  AND versionid NOT IN (897914408, 1054671450, 1054663014)
  AND (snowflake_companyid = -1 OR EXISTS (
      FROM company_listings c
      WHERE c.snowflake_companyid = s.snowflake_companyid AND c.country = s.country
  ))
