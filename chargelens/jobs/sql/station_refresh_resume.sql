-- uses: pull_soundness
WITH polls AS (
    SELECT poll_id,
           CASE WHEN http_status IS DISTINCT FROM 200 OR NOT json_valid(reply) THEN NULL
                WHEN json_type(reply, '$.last_updated') = 'VARCHAR' THEN reply ->> 'last_updated'
           END AS version,
           is_sound, records_in_scope
    FROM feed_polls LEFT JOIN pull_soundness USING (poll_id)
), versioned AS (
    -- A sound pull either loads or is skipped as the stored version; either way it is stored after.
    SELECT *, last_value(if(is_sound, version, NULL) IGNORE NULLS) OVER (ORDER BY poll_id)
                  AS stored_version
    FROM polls
), judged AS (
    SELECT *, CASE WHEN version IS NULL THEN 'failed'
                   WHEN version = lag(stored_version) OVER (ORDER BY poll_id) THEN 'skipped'
                   WHEN is_sound THEN 'loaded'
                   ELSE 'rejected' END AS outcome
    FROM versioned
)
SELECT poll_id, version, outcome, stored_version,
       ifnull(last_value(if(outcome = 'loaded', records_in_scope, NULL) IGNORE NULLS)
                  OVER (ORDER BY poll_id), 0) AS table_rows
FROM judged
