SELECT DISTINCT * EXCLUDE (update_id, received_at) FROM station_updates
