-- uses: station_refresh_resume, station_feed_backfill
SELECT state_fips, poll_id, version, count() AS total_stations,
       count() FILTER (status_code = 'E') AS stations_open,
       count() FILTER (ev_dc_fast_num > 0) AS stations_with_dcfast,
       sum(list_sum([0, ev_level1_evse_num, ev_level2_evse_num, ev_dc_fast_num]))::BIGINT
           AS total_ports
FROM (FROM station_refresh_resume WHERE outcome = 'loaded' ORDER BY poll_id DESC LIMIT 1)
JOIN station_feed_backfill USING (poll_id)
JOIN dim_states ON state_abbr = upper(state)
GROUP BY ALL
