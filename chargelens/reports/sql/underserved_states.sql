-- uses: state_supply_and_demand
SELECT *, total_ev_count / stations_open AS evs_per_open_station,
       row_number() OVER (ORDER BY total_ev_count / stations_open DESC, state_fips)::INTEGER
           AS gap_rank,
       greatest((total_ev_count * sum(stations_open) OVER () - 1) // sum(total_ev_count) OVER () + 1
                - stations_open, 0)::BIGINT AS station_shortfall
FROM state_supply_and_demand
WHERE stations_open > 0
