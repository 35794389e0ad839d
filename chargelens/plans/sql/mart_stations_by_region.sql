-- uses: mart_state_ev_overview
SELECT *,
       if(population > 0, total_stations * 100000 / population, NULL) AS stations_per_100k_pop,
       if(population > 0, total_ev_count * 1000 / population, NULL) AS evs_per_1k_pop,
       total_ev_count / nullif(stations_open, 0) AS evs_per_open_station,
       stations_with_dcfast * 100 / total_stations AS dcfast_penetration_pct
FROM (
    SELECT census_region, count() AS state_count,
           sum(COLUMNS('^(total_stations|stations_open|stations_with_dcfast|total_.*ports)$'))::BIGINT,
           sum(total_ev_count)::BIGINT AS total_ev_count,
           sum(COLUMNS('^(bev_count|phev_count|population)$'))::BIGINT
    FROM mart_state_ev_overview
    GROUP BY census_region
)
