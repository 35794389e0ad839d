-- uses: known_stations
SELECT state_fips, ev_network, count() AS total_stations,
       count() FILTER (dc > 0) AS stations_with_dcfast, sum(ports)::BIGINT AS total_ports,
       count() * 100 / sum(count()) OVER (PARTITION BY state_fips) AS station_share_pct,
       row_number() OVER (PARTITION BY state_fips ORDER BY count() DESC, ev_network)::INTEGER
           AS network_rank
FROM known_stations
WHERE ev_network IS NOT NULL
GROUP BY state_fips, ev_network
