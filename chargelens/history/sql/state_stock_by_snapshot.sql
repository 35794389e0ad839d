-- uses: snapshot_stations, snapshot_calendar
WITH members AS (
    SELECT d.state_fips, c.snapshot_date, count() FILTER (status_code = 'E') AS stations_open,
           list_distinct(list(id)) AS ids
    FROM dim_states d
    JOIN snapshot_calendar c ON true
    LEFT JOIN snapshot_stations s ON upper(state) = state_abbr AND s.snapshot_date = c.snapshot_date
    GROUP BY ALL
), compared AS (
    SELECT *, lag(ids) OVER (PARTITION BY state_fips ORDER BY snapshot_date) AS earlier FROM members
)
SELECT state_fips, snapshot_date, len(ids) AS total_stations, stations_open,
       if(earlier IS NULL, NULL, len(ids) - len(list_intersect(ids, earlier))) AS gained,
       len(earlier) - len(list_intersect(ids, earlier)) AS lost
FROM compared
