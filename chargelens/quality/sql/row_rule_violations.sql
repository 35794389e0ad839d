-- uses: stg_stations
SELECT station_id, 'level1_sign' AS rule_name FROM stg_stations WHERE ev_level1_evse_num < 0
UNION ALL SELECT station_id, 'level2_sign' FROM stg_stations WHERE ev_level2_evse_num < 0
UNION ALL SELECT station_id, 'dcfast_sign' FROM stg_stations WHERE ev_dc_fast_num < 0
UNION ALL SELECT station_id, 'latitude_range' FROM stg_stations WHERE abs(latitude) > 90
UNION ALL SELECT station_id, 'longitude_range' FROM stg_stations WHERE abs(longitude) > 180
UNION ALL SELECT station_id, 'opened_by_as_of' FROM stg_stations
          WHERE status_code = 'E' AND open_date > DATE '2026-05-01'
