-- uses: known_stations
SELECT CASE grouping(census_region, state_fips, city_key)
           WHEN 0 THEN 'city' WHEN 1 THEN 'state' WHEN 3 THEN 'region' ELSE 'nation' END AS geo_level,
       census_region, state_fips, city_key, count() AS total_stations,
       sum(l1)::BIGINT AS total_level1_ports,
       sum(l2)::BIGINT AS total_level2_ports,
       sum(dc)::BIGINT AS total_dcfast_ports,
       count() FILTER (dc > 0) * 100 / count() AS dcfast_penetration_pct
FROM known_stations
GROUP BY ROLLUP (census_region, state_fips, city_key)
HAVING count() > 0
