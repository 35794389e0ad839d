SELECT id AS station_id, count() AS row_count, count(DISTINCT stations) AS distinct_versions
FROM stations
WHERE upper(state) IN (SELECT state_abbr FROM dim_states)
GROUP BY id
HAVING count() > 1
