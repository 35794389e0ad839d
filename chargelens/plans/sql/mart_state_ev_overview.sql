-- uses: fct_stations_by_state, numbered_adoption, newest_population
WITH last_adoption AS (
    SELECT DISTINCT ON (state_fips) * FROM numbered_adoption ORDER BY state_fips, place DESC
)
SELECT state_fips, d.state_abbr, d.state_name, census_region,
       f.* EXCLUDE (state_fips, state_abbr, state_name, stations_temporary),
       registration_year AS ev_data_year, bev_count, phev_count, total_ev_count,
       bev_share, phev_share, yoy_growth_pct AS ev_yoy_growth_pct, population_year, population,
       if(population > 0, total_stations * 100000 / population, NULL) AS stations_per_100k_pop,
       if(population > 0, total_dcfast_ports * 100000 / population, NULL)
           AS dcfast_ports_per_100k_pop,
       if(population > 0, total_ports * 100000 / population, NULL) AS total_ports_per_100k_pop,
       if(population > 0, total_ev_count * 1000 / population, NULL) AS evs_per_1k_pop,
       total_ev_count / nullif(stations_open, 0) AS evs_per_open_station,
       if(total_ev_count > 0, total_ports / total_ev_count, NULL) AS ports_per_ev,
       stations_with_dcfast * 100 / total_stations AS dcfast_penetration_pct,
       total_level2_ports / nullif(stations_open, 0) AS avg_l2_per_open_station
FROM fct_stations_by_state f
JOIN dim_states d USING (state_fips)
LEFT JOIN last_adoption USING (state_fips)
LEFT JOIN newest_population USING (state_fips)
