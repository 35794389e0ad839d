-- uses: known_stations, stg_population, stg_registrations, mart_ev_growth_trends
WITH counted(models, row_count) AS (
    SELECT ['stg_stations'], count() FROM known_stations
    UNION ALL SELECT ['stg_population'], count() FROM stg_population
    UNION ALL SELECT ['stg_registrations', 'fct_ev_adoption_by_state_year'], count()
              FROM stg_registrations
    UNION ALL SELECT ['fct_stations_by_state', 'mart_state_ev_overview'], count(DISTINCT state_fips)
              FROM known_stations
    UNION ALL SELECT ['fct_stations_by_city', 'mart_top_cities'], count(DISTINCT (state_fips, city_key))
              FROM known_stations WHERE city_key IS NOT NULL
    UNION ALL SELECT ['mart_stations_by_region'], count(DISTINCT census_region) FROM known_stations
    UNION ALL SELECT ['fct_stations_by_state_year'], count() * (2026 - 1995 + 1) FROM dim_states
    UNION ALL SELECT ['mart_ev_growth_trends'], count() FROM mart_ev_growth_trends
)
SELECT model,
       CASE model[:3] WHEN 'stg' THEN 'staging' WHEN 'fct' THEN 'curated' ELSE 'analytics' END AS layer,
       if(layer = 'staging', 'view', 'table') AS stored_as, row_count
FROM (SELECT unnest(models) AS model, row_count FROM counted)
