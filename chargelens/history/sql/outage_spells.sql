-- uses: snapshot_stations
WITH islands AS (
    SELECT *, step - row_number() OVER (PARTITION BY id ORDER BY step) AS island
    FROM snapshot_stations
    WHERE status_code = 'T'
), spells AS (
    SELECT id, min(snapshot_date) AS started_on, last(next_date ORDER BY step) AS ended_on,
           first(ev_network ORDER BY step) AS ev_network
    FROM islands
    GROUP BY id, island
)
SELECT spells.*,
       CASE WHEN ended_on IS NULL THEN 'ongoing' WHEN later.id IS NULL THEN 'removed'
            WHEN status_code = 'E' THEN 'reopened' ELSE 'other' END AS ending,
       (ifnull(ended_on, (SELECT max(snapshot_date) FROM station_snapshots)) - started_on)::INTEGER
           AS duration_days
FROM spells
LEFT JOIN snapshot_stations later ON later.id = spells.id AND later.snapshot_date = ended_on
