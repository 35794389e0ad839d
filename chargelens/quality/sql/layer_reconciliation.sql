-- uses: known_stations
SELECT state_fips, count() AS total_stations,
       count(city_key) AS in_city_fact,
       count() - count(city_key) AS without_city,
       count() FILTER (fate = 'not_operational') AS not_operational,
       count() FILTER (fate = 'undated') AS undated,
       count() FILTER (fate = 'before_series') AS before_series,
       count() FILTER (fate = 'after_series') AS after_series,
       count() FILTER (fate = 'in_series') AS in_series
FROM (
    SELECT *, CASE WHEN ifnull(status_code, '') NOT IN ('E', 'T') THEN 'not_operational'
                   WHEN open_date IS NULL THEN 'undated'
                   WHEN year(open_date) < 1995 THEN 'before_series'
                   WHEN year(open_date) > 2026 THEN 'after_series'
                   ELSE 'in_series' END AS fate
    FROM known_stations
)
GROUP BY state_fips
