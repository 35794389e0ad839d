-- uses: known_stations
SELECT state_fips, ev_network, count() AS total_stations,
       count() - count() FILTER (updated_at >= TIMESTAMPTZ '2026-04-25 12:00:00Z') AS stale_stations,
       max(updated_at) AS newest_at,
       CASE WHEN newest_at >= TIMESTAMPTZ '2026-04-30 12:00:00Z' THEN 'pass'
            WHEN newest_at >= TIMESTAMPTZ '2026-04-25 12:00:00Z' THEN 'warn'
            ELSE 'error' END AS status
FROM known_stations
GROUP BY state_fips, ev_network
