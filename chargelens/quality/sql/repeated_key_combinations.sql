-- uses: known_stations
SELECT state_abbr, city, street_address, ev_network,
       count() AS row_count, count(DISTINCT id) AS station_ids, min(id) AS first_station_id
FROM known_stations
GROUP BY ALL
HAVING count() > 1
