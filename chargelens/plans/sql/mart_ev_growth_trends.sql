-- uses: fct_stations_by_state_year, fct_ev_adoption_by_state_year, newest_population
SELECT this.* RENAME (vintage_year AS "year"),
       bev_count, phev_count, total_ev_count, yoy_growth_pct AS ev_yoy_growth_pct,
       population AS population_latest, population_year,
       if(population > 0, this.cumulative_stations * 100000 / population, NULL)
           AS cumulative_stations_per_100k_pop,
       total_ev_count / nullif(this.cumulative_stations, 0) AS evs_per_station,
       earlier.cumulative_stations AS prior_year_cumulative_stations,
       this.new_stations * 100 / nullif(earlier.cumulative_stations, 0) AS stations_yoy_growth_pct
FROM fct_stations_by_state_year this
LEFT JOIN fct_stations_by_state_year earlier
  ON earlier.state_fips = this.state_fips AND earlier.vintage_year = this.vintage_year - 1
LEFT JOIN fct_ev_adoption_by_state_year evs
  ON evs.state_fips = this.state_fips AND registration_year = this.vintage_year
LEFT JOIN newest_population people ON people.state_fips = this.state_fips
