SELECT source, raw_key, count() AS row_count
FROM (
    SELECT 'stations' AS source, state AS raw_key
    FROM stations ANTI JOIN dim_states ON state_abbr = upper(state)
    UNION ALL
    SELECT 'state_population', state_fips FROM state_population ANTI JOIN dim_states USING (state_fips)
    UNION ALL
    SELECT 'ev_registrations', state_name FROM ev_registrations ANTI JOIN dim_states USING (state_name)
)
WHERE raw_key IS NOT NULL
GROUP BY ALL
