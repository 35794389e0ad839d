SELECT state_fips, state_abbr, state_name, registration_year, bev_count, phev_count
FROM ev_registrations
JOIN dim_states USING (state_name)
