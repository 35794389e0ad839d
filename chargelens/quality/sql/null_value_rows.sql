-- uses: stg_stations
SELECT station_id, state_abbr, 'updated_at' AS column_name FROM stg_stations WHERE updated_at IS NULL
UNION ALL SELECT station_id, state_abbr, 'latitude' FROM stg_stations WHERE latitude IS NULL
UNION ALL SELECT station_id, state_abbr, 'longitude' FROM stg_stations WHERE longitude IS NULL
UNION ALL SELECT station_id, state_abbr, 'status_code' FROM stg_stations WHERE status_code IS NULL
