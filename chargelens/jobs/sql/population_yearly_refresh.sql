WITH parsed AS (
    SELECT payload_id, fetched_at, CASE WHEN json_valid(body) THEN body END AS document,
           json_extract(document, '$[*]')[2:] AS data_rows
    FROM population_payloads
    WHERE http_status = 200
), newest AS (
    FROM parsed
    WHERE json_type(document) = 'ARRAY'
      AND [kind FOR kind IN json_type(document, '$[*]') IF kind <> 'ARRAY'] = []
      AND [cells FOR cells IN data_rows
           IF json_array_length(cells) < 3 OR (cells -> 1)::VARCHAR NOT SIMILAR TO '"[+-]?\d+"'
              OR try_cast(cells ->> 1 AS BIGINT) IS NULL] = []
    ORDER BY payload_id DESC
    LIMIT 1
)
SELECT cells ->> 2 AS state_fips, cells ->> 0 AS state_name, (cells ->> 1)::BIGINT AS population,
       2024 AS acs_year, timezone('UTC', fetched_at) AS loaded_at
FROM (SELECT fetched_at, unnest(data_rows) AS cells FROM newest)
