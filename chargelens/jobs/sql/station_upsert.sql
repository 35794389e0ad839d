-- uses: stream_current_stations
WITH applied AS (
    SELECT * EXCLUDE (update_id, deliveries),
           if(id IN (SELECT id FROM stations), 'updated', 'inserted') AS action
    FROM stream_current_stations candidate
    WHERE NOT EXISTS (
        FROM stations
        WHERE id = candidate.id AND (candidate.updated_at IS NULL OR updated_at >= candidate.updated_at)
    )
)
FROM applied
UNION ALL
SELECT *, 'kept' FROM stations ANTI JOIN applied USING (id)
