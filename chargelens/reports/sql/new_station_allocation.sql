-- uses: state_supply_and_demand
WITH offers AS (
    SELECT *, unnest(range(stations_open, stations_open + budget)) AS held
    FROM (SELECT *, ((sum(stations_open) OVER () + 9) // 10)::BIGINT AS budget
          FROM state_supply_and_demand)
), given AS (
    FROM offers
    QUALIFY row_number() OVER (
        ORDER BY held * 1_000_000_000_000_000_000_000_000 // total_ev_count, state_fips) <= budget
)
SELECT *, total_ev_count / nullif(stations_open + allocated, 0) AS evs_per_station_after
FROM (
    SELECT *, (SELECT count() FROM given WHERE state_fips = s.state_fips) AS allocated
    FROM state_supply_and_demand s
)
