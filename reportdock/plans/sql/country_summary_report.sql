SELECT country, reports, total,
       CAST(CAST(round(10000 * reports / total) AS INTEGER) * 0.01 AS DECIMAL(5, 2)) AS share_pct,
       '<li>' || country || ': ' || reports || ' (' || share_pct || '%)</li>' AS list_item
FROM (
    SELECT country, count(*) AS reports, (SELECT count(*) FROM broker_research) AS total
    FROM broker_research
    GROUP BY country
)
