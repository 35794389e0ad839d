-- uses: known_stations
SELECT state_fips, city_key, count() FILTER (status_code = 'E') AS stations_open,
       (sum(ports) FILTER (status_code = 'E'))::BIGINT AS open_ports,
       count() FILTER (dc > 0 AND status_code = 'P') AS fast_planned,
       count() FILTER (dc > 0 AND status_code = 'T') AS fast_unavailable
FROM known_stations
WHERE city_key IS NOT NULL
GROUP BY ALL
HAVING max(dc) FILTER (status_code = 'E') <= 0
