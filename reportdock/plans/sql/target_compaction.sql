SELECT *, count(*) OVER (PARTITION BY country, versionid) AS copies
FROM broker_research
QUALIFY 1 = row_number() OVER (
    PARTITION BY country, versionid
    ORDER BY date_published DESC, contributor DESC, analyst DESC, snowflake_companyid DESC,
             headline DESC, report_type DESC, pages DESC, path_to_s3 DESC
)
