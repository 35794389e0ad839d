-- uses: snapshot_stations
WITH cells AS (
    SELECT snapshot_date, previous_date, next_date, id, name, place,
           json_extract(to_json(s), '$.' || name)::VARCHAR AS content
    FROM snapshot_stations s
    JOIN (SELECT column_name AS name, row_number() OVER () AS place FROM (DESCRIBE stations))
      ON name NOT IN ('updated_at', 'date_last_confirmed')
)
SELECT later.snapshot_date, later.id, later.previous_date, 'changed' AS change_type,
       string_agg(later.name, ',' ORDER BY later.place) AS changed_columns
FROM cells later
JOIN cells earlier
  ON (earlier.id, earlier.name, earlier.snapshot_date) = (later.id, later.name, later.previous_date)
WHERE earlier.content IS DISTINCT FROM later.content
GROUP BY ALL
UNION ALL
SELECT snapshot_date, id, previous_date, 'added', NULL
FROM snapshot_stations s
WHERE previous_date IS NOT NULL
  AND NOT EXISTS (FROM station_snapshots WHERE id = s.id AND snapshot_date = s.previous_date)
UNION ALL
SELECT next_date, id, snapshot_date, 'removed', NULL
FROM snapshot_stations s
WHERE next_date IS NOT NULL
  AND NOT EXISTS (FROM station_snapshots WHERE id = s.id AND snapshot_date = s.next_date)
