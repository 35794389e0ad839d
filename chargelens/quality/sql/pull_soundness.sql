-- uses: payload_count_reconciliation, feed_records, record_field_faults
SELECT *, bad_envelopes = 0 AND faulty_records = 0 AS is_sound
FROM (
    SELECT poll_id, count() AS files, count() FILTER (verdict <> 'ok') AS bad_envelopes,
           ifnull(sum(actual_count), 0)::BIGINT AS records,
           ifnull(sum(faulty), 0)::BIGINT AS faulty_records,
           ifnull(sum(wanted), 0)::BIGINT AS records_in_scope
    FROM payload_count_reconciliation
    LEFT JOIN (
        SELECT file_id, count(DISTINCT record_index) AS faulty FROM record_field_faults GROUP BY ALL
    ) USING (file_id)
    LEFT JOIN (
        SELECT file_id, count() AS wanted FROM feed_records WHERE in_scope GROUP BY ALL
    ) USING (file_id)
    GROUP BY poll_id
)
