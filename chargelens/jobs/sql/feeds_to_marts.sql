-- uses: station_daily_refresh, population_yearly_refresh, states_csv_load, registrations_csv_load
WITH supply AS (
    SELECT upper(state) AS state_abbr, count() AS total_stations,
           count() FILTER (status_code = 'E') AS stations_open,
           sum(list_sum([0, ev_level1_evse_num, ev_level2_evse_num, ev_dc_fast_num]))::BIGINT
               AS total_ports
    FROM station_daily_refresh
    GROUP BY ALL
), demand AS (
    SELECT DISTINCT ON (state_name)
           state_name, registration_year AS ev_data_year, bev_count + phev_count AS total_ev_count
    FROM registrations_csv_load
    ORDER BY state_name, registration_year DESC NULLS LAST, bev_count DESC NULLS LAST,
             phev_count DESC NULLS LAST
), people AS (
    SELECT state_fips, max(population) AS population FROM population_yearly_refresh GROUP BY ALL
)
SELECT state_fips, state_abbr, state_name, total_stations, stations_open, total_ports,
       ev_data_year, total_ev_count, population,
       if(population > 0, total_stations * 100000 / population, NULL) AS stations_per_100k_pop,
       total_ev_count / nullif(stations_open, 0) AS evs_per_open_station
FROM states_csv_load
JOIN supply USING (state_abbr)
LEFT JOIN demand USING (state_name)
LEFT JOIN people USING (state_fips)
