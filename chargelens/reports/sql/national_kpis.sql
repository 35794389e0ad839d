-- uses: mart_state_ev_overview
SELECT *,
       if(population > 0, total_stations * 100000 / population, NULL) AS stations_per_100k_pop,
       total_ev_count / nullif(stations_open, 0) AS evs_per_open_station,
       stations_with_dcfast * 100 / total_stations AS dcfast_penetration_pct
FROM (
    SELECT scope, count(state_fips) AS state_count,
           sum(COLUMNS(['total_stations', 'stations_open', 'stations_with_dcfast', 'total_ports',
                        'total_ev_count', 'population']))::BIGINT
    FROM (VALUES ('all'), ('mainland')) scopes(scope)
    LEFT JOIN mart_state_ev_overview ON scope = 'all' OR census_region <> 'Territory'
    GROUP BY scope
)
