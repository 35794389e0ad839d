-- uses: feed_documents
SELECT file_id, poll_id,
       if(json_type(document, '$.total_results') IN ('BIGINT', 'UBIGINT'),
          try_cast(document ->> 'total_results' AS BIGINT), NULL) AS declared_count,
       if(json_type(document, '$.fuel_stations') = 'ARRAY',
          json_array_length(document, '$.fuel_stations')::BIGINT, NULL) AS actual_count,
       CASE WHEN document IS NULL THEN 'unreadable'
            WHEN declared_count IS NULL OR actual_count IS NULL THEN 'incomplete'
            WHEN declared_count <> actual_count THEN 'mismatch'
            ELSE 'ok' END AS verdict
FROM feed_documents
