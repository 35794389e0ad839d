-- uses: snapshot_calendar
WITH cities AS (
    SELECT snapshot_date, state_fips, lower(trim(city, ' ')) AS city_key,
           {total_stations: count(),
            stations_open: count() FILTER (status_code = 'E'),
            total_ports:
                sum(list_sum([0, ev_level1_evse_num, ev_level2_evse_num, ev_dc_fast_num]))::BIGINT}
               AS totals
    FROM station_snapshots
    JOIN dim_states ON state_abbr = upper(state)
    WHERE trim(city, ' ') <> ''
    GROUP BY ALL
), changes AS (
    SELECT later.state_fips, later.city_key, max(later.snapshot_date) AS last_changed
    FROM cities later
    JOIN snapshot_calendar c USING (snapshot_date)
    ANTI JOIN cities earlier
      ON earlier.snapshot_date = previous_date AND earlier.state_fips = later.state_fips
     AND earlier.city_key = later.city_key AND earlier.totals = later.totals
    GROUP BY ALL
)
SELECT state_fips, city_key, totals.*, last_changed
FROM cities
JOIN changes USING (state_fips, city_key)
WHERE snapshot_date = (SELECT max(snapshot_date) FROM station_snapshots)
