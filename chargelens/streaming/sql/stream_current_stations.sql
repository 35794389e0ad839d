SELECT * EXCLUDE (update_id, received_at), update_id, count() OVER (PARTITION BY id) AS deliveries
FROM station_updates
QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST, update_id DESC) = 1
