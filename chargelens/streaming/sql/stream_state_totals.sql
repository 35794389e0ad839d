-- uses: station_upsert
SELECT state_fips, count() AS total_stations,
       count() FILTER (status_code = 'E') AS stations_open,
       count() FILTER (ev_dc_fast_num > 0) AS stations_with_dcfast,
       sum(list_sum([0, ev_level1_evse_num, ev_level2_evse_num, ev_dc_fast_num]))::BIGINT
           AS total_ports
FROM station_upsert
JOIN dim_states ON state_abbr = upper(state)
GROUP BY ALL
