-- uses: known_stations, stg_registrations
SELECT state_fips,
       (SELECT count() FROM known_stations WHERE state_fips = latest.state_fips AND status_code = 'E')
           AS stations_open,
       bev_count + phev_count AS total_ev_count
FROM (
    SELECT DISTINCT ON (state_fips) *
    FROM stg_registrations
    ORDER BY registration_year DESC NULLS LAST, bev_count DESC NULLS LAST, phev_count DESC NULLS LAST
) latest
WHERE total_ev_count > 0
