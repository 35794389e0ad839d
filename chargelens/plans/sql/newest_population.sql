-- uses: stg_population
SELECT DISTINCT ON (state_fips) state_fips, acs_year AS population_year, population
FROM stg_population
ORDER BY state_fips, acs_year DESC NULLS LAST, population DESC NULLS LAST
