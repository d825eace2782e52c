-- uses: run_results
WITH timed AS (
    SELECT *,
           epoch_us(finished_at) - epoch_us(started_at) AS elapsed,
           CAST(floor(elapsed / 60000000) AS BIGINT) AS minutes,
           CAST(round_even((elapsed - minutes * 60000000) / 1000000, 0) AS INTEGER) AS seconds,
           CASE
               WHEN finished_at IS NULL THEN countries[-1:]
               ELSE [c FOR c IN countries IF c <> 'Missing']
                   || IF(download_count > reports, ['missing'], [])
           END AS tagged
    FROM run_results
)
SELECT run_id,
       concat(
           IF(finished_at IS NULL, '[ERROR]', '[COMPLETED]'),
           ' Daily Broker Research Alert',
           array_to_string(
               [': ' || c || ' (' || coalesce(broker_list, 'None') || ')' FOR c IN tagged], ''
           )
       ) AS subject,
       reports, minutes, seconds,
       '<html><body><p>Run ' || run_id || IF(
           finished_at IS NULL,
           ' failed before it could finish; its pages show ' || reports || ' new reports.</p>'
               || '<p>Check its log for the error, then start resume_stopped_runs.',
           ' has finished with ' || reports || ' new reports.</p>'
               || '<p>It took ' || minutes || ' minutes and ' || seconds || ' seconds.'
       ) || '</p></body></html>' AS body
FROM timed
