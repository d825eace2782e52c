SELECT * REPLACE (
    nullif(contributor, '') AS contributor,
    nullif(analyst, '') AS analyst,
    nullif(country, '') AS country,
    nullif(headline, '') AS headline,
    nullif(report_type, '') AS report_type,
    nullif(path_to_s3, '') AS path_to_s3
)
FROM broker_research
