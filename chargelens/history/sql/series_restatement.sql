-- uses: snapshot_calendar
WITH stock AS (
    SELECT c.snapshot_date, state_fips, y::INTEGER AS vintage_year, count(id) AS cumulative_stations
    FROM dim_states
    JOIN snapshot_calendar c ON true
    JOIN range(1995, 2027) years(y) ON true
    LEFT JOIN station_snapshots s
      ON upper(state) = state_abbr AND s.snapshot_date = c.snapshot_date
     AND status_code IN ('E', 'T') AND year(open_date) BETWEEN 1995 AND y
    GROUP BY ALL
)
SELECT *,
       lag(cumulative_stations) OVER (PARTITION BY state_fips, vintage_year ORDER BY snapshot_date)
           AS previous_stations,
       cumulative_stations - previous_stations AS restated_by
FROM stock
QUALIFY restated_by <> 0
