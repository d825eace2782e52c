-- uses: company_listings
WITH checked AS (
    SELECT b.*, coalesce(snowflake_companyid, -1) <> -1 AND c.country IS NULL AS purged
    FROM broker_research b LEFT JOIN company_listings c USING (country, snowflake_companyid)
)
SELECT country, versionid, snowflake_companyid, path_to_s3,
       EXISTS (FROM archive_objects WHERE object_key = j.path_to_s3)
           AND NOT EXISTS (FROM checked k WHERE NOT k.purged AND k.path_to_s3 = j.path_to_s3)
           AS frees_object
FROM checked j
WHERE purged
