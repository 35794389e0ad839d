-- uses: feed_records
WITH fields AS (
    SELECT file_id, record_index, column_name AS field_name, column_type,
           json_type(record, '$.' || column_name) AS kind,
           json_extract_string(record, '$.' || column_name) AS content,
           json_type(record, '$.ev_connector_types[*]') AS connector_kinds
    FROM feed_records
    JOIN (DESCRIBE stations) ON true
), judged AS (
    SELECT *, CASE
        WHEN kind IS NULL THEN field_name = 'ev_connector_types'
        WHEN kind = 'NULL' THEN field_name <> 'id'
        WHEN column_type = 'BIGINT'
            THEN kind IN ('BIGINT', 'UBIGINT') AND try_cast(content AS BIGINT) IS NOT NULL
        WHEN column_type = 'DOUBLE' THEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        WHEN kind = 'VARCHAR' AND content = '' THEN true
        WHEN field_name = 'ev_connector_types'
            THEN kind = 'ARRAY' AND [k FOR k IN connector_kinds IF k <> 'VARCHAR'] = []
        WHEN kind <> 'VARCHAR' THEN false
        WHEN column_type = 'DATE'
            THEN content SIMILAR TO '\d{4}-\d\d-\d\d' AND try_cast(content AS DATE) IS NOT NULL
        WHEN field_name = 'updated_at'
            THEN content SIMILAR TO '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)'
                 AND try_cast(content AS TIMESTAMPTZ) IS NOT NULL
        ELSE true END AS is_good
    FROM fields
)
SELECT file_id, record_index, field_name, if(kind IS NULL, 'missing', 'unfit') AS fault
FROM judged
WHERE NOT is_good
