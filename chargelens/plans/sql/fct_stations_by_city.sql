-- uses: known_stations
WITH labelled AS (
    SELECT *, array_to_string(list_transform(string_split(city_key, ''), lambda letter, place:
        CASE WHEN place = 1
               OR regexp_matches(city_key[place - 1], '[[:space:][:punct:]]')
                  AND city_key[place - 1] NOT IN ('''', '`', '=')
             THEN upper(letter) ELSE letter END), '') AS label
    FROM known_stations
    WHERE city_key IS NOT NULL
)
SELECT state_fips, state_abbr, state_name, label AS city,
       count() AS total_stations,
       count() FILTER (status_code = 'E') AS stations_open,
       count() FILTER (dc > 0) AS stations_with_dcfast,
       sum(l1)::BIGINT AS total_level1_ports,
       sum(l2)::BIGINT AS total_level2_ports,
       sum(dc)::BIGINT AS total_dcfast_ports,
       sum(ports)::BIGINT AS total_ports
FROM labelled
GROUP BY ALL
