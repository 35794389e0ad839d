SELECT id AS station_id, state_fips, state_abbr, state_name, station_name, street_address, city, zip,
       latitude, longitude, ev_level1_evse_num, ev_level2_evse_num, ev_dc_fast_num,
       ev_connector_types, ev_network, ev_pricing, status_code, access_code, facility_type,
       date_last_confirmed, open_date, updated_at
FROM stations
JOIN dim_states ON state_abbr = upper(state)
