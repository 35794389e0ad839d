-- uses: feed_documents
SELECT *, ifnull((record ->> 'fuel_type_code') = 'ELEC' AND (record ->> 'country') = 'US'
                 AND (record ->> 'access_code') = 'public'
                 AND (record ->> 'status_code') IN ('E', 'P', 'T'), false) AS in_scope
FROM (
    SELECT file_id, poll_id, (generate_subscripts(records, 1) - 1)::INTEGER AS record_index,
           unnest(records) AS record
    FROM (SELECT *, json_extract(document, '$.fuel_stations[*]') AS records FROM feed_documents
          WHERE json_type(document, '$.fuel_stations') = 'ARRAY')
)
