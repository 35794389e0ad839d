-- uses: known_stations
WITH standing AS (
    SELECT state_fips, city_key, open_date, unnest(range(year(open_date), 2027))::INTEGER AS "year"
    FROM known_stations
    WHERE city_key IS NOT NULL AND status_code IN ('E', 'T') AND year(open_date) >= 1995
), stock AS (
    SELECT state_fips, city_key, "year", count() FILTER (year(open_date) = "year") AS new_stations,
           count() AS cumulative_stations
    FROM standing
    GROUP BY ALL
)
SELECT *,
       100 * new_stations
           / lag(cumulative_stations) OVER (PARTITION BY state_fips, city_key ORDER BY "year")
           AS stations_yoy_growth_pct,
       row_number() OVER (
           PARTITION BY state_fips, "year" ORDER BY cumulative_stations DESC, city_key
       )::INTEGER AS state_rank
FROM stock
