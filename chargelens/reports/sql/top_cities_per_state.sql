-- uses: mart_top_cities
SELECT state_fips, state_rank, city, total_stations, stations_open, total_ports
FROM mart_top_cities
WHERE state_rank <= 20
