SELECT file_id, poll_id,
       CASE WHEN NOT json_valid(body) THEN NULL WHEN json_type(body) = 'OBJECT' THEN body END
           AS document
FROM station_payloads
