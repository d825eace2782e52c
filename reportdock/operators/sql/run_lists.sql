-- Each run with the entries of its country list and of its excluded brokers.
WITH quoted AS (
    SELECT *,
           regexp_replace(country_list, $$'[^']*'|"[^"]*"$$, 'x', 'g') AS country_shape,
           regexp_replace(missing_broker, $$('[^']*')+$$, 'x', 'g') AS broker_shape,
           [q[2:-2] FOR q IN regexp_extract_all(country_list, $$'[^']*'|"[^"]*"$$)][1:-1:2] AS named
    FROM scrape_runs
)
SELECT * EXCLUDE (country_shape, broker_shape, named),
       CASE
           WHEN regexp_full_match(country_shape, '\{x: ?x(, ?x: ?x)*\}')
           THEN [entry FOR entry, i IN named IF list_position(named, entry) = i]
           ELSE []
       END AS countries,
       CASE
           WHEN missing_broker = '' THEN ['']
           WHEN regexp_full_match(broker_shape, '\(x(, ?x)*\)') THEN [
               replace(q[2:-2], $$''$$, $$'$$)
               FOR q IN regexp_extract_all(missing_broker, $$('[^']*')+$$)
           ]
           ELSE []
       END AS brokers
FROM quoted
