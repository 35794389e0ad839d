-- uses: known_stations
WITH stock AS (
    SELECT d.state_fips, m::DATE AS month_start, ports, datediff('month', open_date, m) AS age
    FROM dim_states d
    JOIN range(DATE '1995-01-01', DATE '2026-05-01', INTERVAL 1 MONTH) months(m) ON true
    LEFT JOIN known_stations s
      ON s.state_fips = d.state_fips AND status_code IN ('E', 'T')
     AND date_trunc('month', open_date) BETWEEN DATE '1995-01-01' AND m
)
SELECT state_fips, month_start, count() FILTER (age = 0) AS new_stations,
       sum(if(age = 0, ports, 0))::BIGINT AS new_total_ports, count(age) AS cumulative_stations,
       count() FILTER (age < 12) AS trailing_12m_stations
FROM stock
GROUP BY ALL
