-- uses: run_lists
WITH lists AS (
    SELECT run_id, 'country_list' AS setting, [c FOR c IN countries IF c <> 'Missing'] AS items
    FROM run_lists
    UNION ALL
    SELECT run_id, 'missing_broker', brokers FROM run_lists
    UNION ALL
    SELECT run_id, 'main_email', string_split(trim(main_email, '[]'), ', ') FROM run_lists
    UNION ALL
    SELECT run_id, 'cc_email', string_split(trim(cc_email, '[]'), ', ') FROM run_lists
)
SELECT run_id, setting, CAST(generate_subscripts(items, 1) - 1 AS INTEGER) AS item_no,
       unnest(items) AS item
FROM lists
