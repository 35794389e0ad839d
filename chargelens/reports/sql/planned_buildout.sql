-- uses: known_stations, mart_state_ev_overview
WITH supply AS (
    SELECT state_fips, count() FILTER (status_code = 'E') AS stations_open,
           count() FILTER (planned) AS stations_planned,
           count() FILTER (planned AND open_date <= DATE '2026-05-01') AS overdue,
           count() FILTER (planned AND open_date BETWEEN DATE '2026-05-02' AND DATE '2027-05-01')
               AS due_in_12_months,
           count() FILTER (planned AND open_date > DATE '2027-05-01') AS due_later,
           count() FILTER (planned AND open_date IS NULL) AS undated
    FROM (SELECT *, status_code = 'P' AS planned FROM known_stations)
    WHERE status_code IN ('E', 'P')
    GROUP BY state_fips
)
SELECT *, total_ev_count / nullif(stations_open, 0) AS evs_per_open_station,
       total_ev_count / (stations_open + stations_planned) AS evs_per_station_when_built
FROM supply
JOIN (SELECT state_fips, total_ev_count FROM mart_state_ev_overview) USING (state_fips)
