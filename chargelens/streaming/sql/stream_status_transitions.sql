WITH sightings AS (
    SELECT id, updated_at, arg_max(status_code, update_id) AS status_code
    FROM station_updates
    WHERE updated_at IS NOT NULL AND status_code IS NOT NULL
    GROUP BY ALL
)
SELECT id, updated_at AS changed_at, lag(status_code) OVER timeline AS from_status,
       status_code AS to_status, lag(updated_at) OVER timeline AS previous_seen_at
FROM sightings
WINDOW timeline AS (PARTITION BY id ORDER BY updated_at)
QUALIFY from_status <> to_status
