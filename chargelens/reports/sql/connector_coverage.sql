-- uses: known_stations
WITH offered AS (
    SELECT state_fips, status_code, in_state,
           unnest(list_distinct([upper(trim(code, ' ')) FOR code IN split(ev_connector_types, ',')]))
               AS connector
    FROM (SELECT *, count() OVER (PARTITION BY state_fips) AS in_state FROM known_stations)
)
SELECT state_fips, connector, count() AS total_stations,
       count() FILTER (status_code = 'E') AS stations_open,
       count() * 100 / any_value(in_state) AS coverage_pct
FROM offered
WHERE connector <> ''
GROUP BY ALL
