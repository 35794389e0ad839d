-- uses: feed_records, record_field_faults
SELECT file_id, record_index, poll_id,
       try_cast(record ->> 'id' AS BIGINT) AS id,
       nullif(record ->> 'station_name', '') AS station_name,
       try_cast(record ->> 'updated_at' AS TIMESTAMPTZ) AS updated_at,
       try_cast(record ->> 'date_last_confirmed' AS DATE) AS date_last_confirmed,
       try_cast(record ->> 'latitude' AS DOUBLE) AS latitude,
       try_cast(record ->> 'longitude' AS DOUBLE) AS longitude,
       nullif(record ->> 'street_address', '') AS street_address,
       nullif(record ->> 'city', '') AS city,
       nullif(record ->> 'state', '') AS state,
       nullif(record ->> 'zip', '') AS zip,
       try_cast(record ->> 'ev_level1_evse_num' AS BIGINT) AS ev_level1_evse_num,
       try_cast(record ->> 'ev_level2_evse_num' AS BIGINT) AS ev_level2_evse_num,
       try_cast(record ->> 'ev_dc_fast_num' AS BIGINT) AS ev_dc_fast_num,
       nullif(array_to_string(record ->> '$.ev_connector_types[*]', ','), '') AS ev_connector_types,
       record ->> 'status_code' AS status_code,
       record ->> 'access_code' AS access_code,
       nullif(record ->> 'ev_network', '') AS ev_network,
       nullif(record ->> 'ev_pricing', '') AS ev_pricing,
       nullif(record ->> 'facility_type', '') AS facility_type,
       try_cast(record ->> 'open_date' AS DATE) AS open_date
FROM feed_records
ANTI JOIN record_field_faults USING (file_id, record_index)
WHERE in_scope
