-- uses: known_stations, stg_registrations
WITH supply AS (
    SELECT r.census_region, y::INTEGER AS "year",
           count() FILTER (year(open_date) = y) AS new_stations, count(id) AS cumulative_stations
    FROM (SELECT DISTINCT census_region FROM dim_states) r
    JOIN range(1995, 2027) years(y) ON true
    LEFT JOIN known_stations s
      ON s.census_region = r.census_region AND status_code IN ('E', 'T')
     AND year(open_date) BETWEEN 1995 AND y
    GROUP BY ALL
), demand AS (
    SELECT census_region, registration_year AS "year", count(bev_count + phev_count) AS reporting,
           sum(bev_count + phev_count)::BIGINT AS total_ev_count
    FROM (
        SELECT DISTINCT ON (state_fips, registration_year) *
        FROM stg_registrations
        ORDER BY bev_count DESC NULLS LAST, phev_count DESC NULLS LAST
    )
    JOIN dim_states USING (state_fips)
    GROUP BY ALL
)
SELECT supply.*, ifnull(reporting, 0) AS ev_states, total_ev_count,
       total_ev_count / nullif(cumulative_stations, 0) AS evs_per_station,
       100 * new_stations
           / nullif(lag(cumulative_stations) OVER (PARTITION BY census_region ORDER BY "year"), 0)
           AS stations_yoy_growth_pct
FROM supply
LEFT JOIN demand USING (census_region, "year")
