SELECT *,
       nullif(lower(trim(city, ' ')), '') AS city_key,
       ifnull(ev_level1_evse_num, 0) AS l1,
       ifnull(ev_level2_evse_num, 0) AS l2,
       ifnull(ev_dc_fast_num, 0) AS dc,
       l1 + l2 + dc AS ports
FROM stations
JOIN dim_states ON state_abbr = upper(state)
