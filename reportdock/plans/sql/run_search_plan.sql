-- uses: run_lists
WITH runs AS (
    SELECT run_id, (started_at AT TIME ZONE 'UTC')::DATE AS day,
           [entry FOR entry IN countries IF entry <> 'Missing'] AS searched,
           [q[2:-2] FOR q IN regexp_extract_all(country_list, $$'[^']*'|"[^"]*"$$)] AS quoted
    FROM run_lists
), searches AS (
    SELECT *, unnest(searched) AS country, generate_subscripts(searched, 1)::INT AS search_no
    FROM runs
)
SELECT run_id, search_no, country,
       list_filter(quoted, lambda q, i: i % 2 = 0 AND quoted[i - 1] = country)[-1] AS portal_code,
       day - 2 AS date_from, day AS date_to,
       strftime(day - 2, '%m/%d/%Y') AS from_text, strftime(day, '%m/%d/%Y') AS to_text
FROM searches
