SELECT state_fips, state_abbr, dim_states.state_name, population, acs_year, loaded_at
FROM state_population
JOIN dim_states USING (state_fips)
