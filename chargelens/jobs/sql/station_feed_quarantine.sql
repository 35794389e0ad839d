-- uses: payload_count_reconciliation, record_field_faults
SELECT file_id, record_index, poll_id,
       string_agg(fault || ' ' || field_name, ',' ORDER BY place) AS reason
FROM record_field_faults
JOIN station_payloads USING (file_id)
JOIN (SELECT column_name AS field_name, row_number() OVER () AS place FROM (DESCRIBE stations))
    USING (field_name)
GROUP BY ALL
UNION ALL
SELECT file_id, NULL, poll_id, verdict FROM payload_count_reconciliation WHERE actual_count IS NULL
