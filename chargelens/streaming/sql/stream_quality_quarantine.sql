SELECT update_id, id,
       concat_ws(',',
           if(state_fips IS NULL, 'unknown_state', NULL),
           if(updated_at IS NULL, 'null_updated_at', NULL),
           if(latitude IS NULL, 'null_latitude', NULL),
           if(longitude IS NULL, 'null_longitude', NULL),
           if(status_code IS NULL, 'null_status_code', NULL),
           if(status_code NOT IN ('E', 'P', 'T'), 'bad_status_code', NULL)) AS reasons
FROM station_updates
LEFT JOIN dim_states ON state_abbr = upper(state)
WHERE reasons <> ''
