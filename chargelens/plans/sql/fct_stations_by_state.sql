-- uses: known_stations
SELECT state_fips, state_abbr, state_name,
       count() AS total_stations,
       count() FILTER (status_code = 'E') AS stations_open,
       count() FILTER (status_code = 'P') AS stations_planned,
       count() FILTER (status_code = 'T') AS stations_temporary,
       count() FILTER (dc > 0) AS stations_with_dcfast,
       sum(l1)::BIGINT AS total_level1_ports,
       sum(l2)::BIGINT AS total_level2_ports,
       sum(dc)::BIGINT AS total_dcfast_ports,
       sum(ports)::BIGINT AS total_ports,
       count(DISTINCT ev_network) AS distinct_networks,
       min(open_date) AS earliest_station_opened,
       max(open_date) AS latest_station_opened
FROM known_stations
GROUP BY ALL
