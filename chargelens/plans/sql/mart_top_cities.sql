-- uses: fct_stations_by_city
SELECT *, row_number() OVER (PARTITION BY state_fips ORDER BY national_rank)::INTEGER AS state_rank
FROM (
    SELECT * EXCLUDE (total_level1_ports),
           row_number() OVER (ORDER BY total_stations DESC, city, state_fips)::INTEGER
               AS national_rank
    FROM fct_stations_by_city
)
