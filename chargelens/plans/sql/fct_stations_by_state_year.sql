-- uses: known_stations
WITH stock AS (
    SELECT d.state_fips, d.state_abbr, d.state_name, y::INTEGER AS vintage_year,
           id, l1, l2, dc, ports, year(open_date) = y AS is_new
    FROM dim_states d
    JOIN range(1995, 2027) years(y) ON true
    LEFT JOIN known_stations s
      ON s.state_fips = d.state_fips AND status_code IN ('E', 'T')
     AND year(open_date) BETWEEN 1995 AND y
)
SELECT state_fips, state_abbr, state_name, vintage_year,
       count() FILTER (is_new) AS new_stations,
       sum(if(is_new, l1, 0))::BIGINT AS new_level1_ports,
       sum(if(is_new, l2, 0))::BIGINT AS new_level2_ports,
       sum(if(is_new, dc, 0))::BIGINT AS new_dcfast_ports,
       sum(if(is_new, ports, 0))::BIGINT AS new_total_ports,
       count(id) AS cumulative_stations,
       ifnull(sum(l1), 0)::BIGINT AS cumulative_level1_ports,
       ifnull(sum(l2), 0)::BIGINT AS cumulative_level2_ports,
       ifnull(sum(dc), 0)::BIGINT AS cumulative_dcfast_ports,
       ifnull(sum(ports), 0)::BIGINT AS cumulative_total_ports
FROM stock
GROUP BY ALL
