-- uses: mart_top_cities
SELECT national_rank, state_fips, state_abbr, city, total_stations, stations_open, total_ports
FROM mart_top_cities
WHERE national_rank <= 20
