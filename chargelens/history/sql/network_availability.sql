-- uses: snapshot_stations
SELECT nullif(lower(trim(ev_network, ' ')), '') AS network_key,
       sum(next_date - snapshot_date)::BIGINT AS station_days,
       sum(if(status_code = 'T', next_date - snapshot_date, 0))::BIGINT AS unavailable_days,
       (station_days - unavailable_days) * 100 / station_days AS availability_pct
FROM snapshot_stations
WHERE status_code IN ('E', 'T') AND next_date IS NOT NULL
GROUP BY network_key
