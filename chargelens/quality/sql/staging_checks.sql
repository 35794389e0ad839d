-- uses: stg_stations, stg_population, stg_registrations
WITH counted(model, kind, column_name, failures) AS (
    SELECT 'stg_stations', 'not_null', name, value FROM (
        UNPIVOT (SELECT count() - count(COLUMNS(*)) FROM stg_stations)
        ON station_id, updated_at, latitude, longitude, state_abbr, status_code)
    UNION ALL
    SELECT 'stg_population', 'not_null', name, value FROM (
        UNPIVOT (SELECT count() - count(COLUMNS(*)) FROM stg_population)
        ON state_fips, state_name, population, acs_year)
    UNION ALL
    SELECT 'stg_registrations', 'not_null', name, value FROM (
        UNPIVOT (SELECT count() - count(COLUMNS(*)) FROM stg_registrations)
        ON state_name, registration_year, bev_count, phev_count)
    UNION ALL
    SELECT 'stg_stations', 'unique', 'station_id', count(station_id)
    FROM (SELECT station_id FROM stg_stations GROUP BY ALL HAVING count() > 1)
    UNION ALL
    SELECT 'stg_population', 'unique', 'state_fips', count(state_fips)
    FROM (SELECT state_fips FROM stg_population GROUP BY ALL HAVING count() > 1)
    UNION ALL
    SELECT 'stg_registrations', 'unique_combination', 'state_name,registration_year', count()
    FROM (SELECT state_name, registration_year FROM stg_registrations GROUP BY ALL HAVING count() > 1)
    UNION ALL
    SELECT 'stg_stations', 'accepted_values', 'status_code', count()
    FROM stg_stations WHERE status_code NOT IN ('E', 'P', 'T')
    UNION ALL
    SELECT 'stg_population', 'expression', 'population', count()
    FROM stg_population WHERE population <= 0
    UNION ALL
    SELECT 'stg_registrations', 'expression', 'bev_count', count()
    FROM stg_registrations WHERE bev_count < 0
    UNION ALL
    SELECT 'stg_registrations', 'expression', 'phev_count', count()
    FROM stg_registrations WHERE phev_count < 0
)
SELECT *, failures = 0 AS passed FROM counted
