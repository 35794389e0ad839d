SELECT floor(latitude * 8)::INTEGER AS cell_row, floor(longitude * 8)::INTEGER AS cell_col,
       count() AS stations_open,
       sum(list_sum([0, ev_level1_evse_num, ev_level2_evse_num, ev_dc_fast_num]))::BIGINT
           AS total_ports,
       count() FILTER (ev_dc_fast_num > 0) AS stations_with_dcfast
FROM stations
WHERE status_code = 'E' AND abs(latitude) <= 90 AND abs(longitude) <= 180
  AND NOT (latitude = 0 AND longitude = 0)
GROUP BY ALL
