-- uses: feed_records
WITH keys AS (
    SELECT poll_id, record, records, unnest(list_distinct(json_keys(record))) AS field_name
    FROM (SELECT *, count() OVER (PARTITION BY poll_id) AS records FROM feed_records)
)
SELECT poll_id, field_name, count() AS present, any_value(records) - count() AS absent,
       count() FILTER (json_type(record, '/' || field_name) = 'NULL') AS null_values,
       count() FILTER (json_extract_string(record, '/' || field_name) = '') AS empty_strings,
       field_name IN (SELECT column_name FROM (DESCRIBE stations)) AS is_stored
FROM keys
GROUP BY poll_id, field_name
