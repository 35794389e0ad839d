-- uses: known_stations
WITH coded AS (
    SELECT *, trim(zip, ' ') AS written,
           CASE WHEN written SIMILAR TO '[0-9]{3,5}' THEN lpad(written, 5, '0')
                WHEN written SIMILAR TO '[0-9]{3,5}-?[0-9]{4}'
                    THEN left(lpad(replace(written, '-', ''), 9, '0'), 5) END AS zip5
    FROM known_stations
)
SELECT state_fips, zip5, count() AS total_stations,
       count() FILTER (status_code = 'E') AS stations_open,
       count() FILTER (dc > 0) AS stations_with_dcfast, sum(ports)::BIGINT AS total_ports
FROM coded
GROUP BY state_fips, zip5
