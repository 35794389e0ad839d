-- uses: known_stations
WITH by_network AS (
    SELECT state_fips, lower(trim(ev_network, ' ')) AS network_key, count() AS own
    FROM known_stations
    WHERE status_code = 'E' AND trim(ev_network, ' ') != ''
    GROUP BY ALL
)
SELECT state_fips, count() AS networks, sum(own)::BIGINT AS stations_open,
       first(network_key ORDER BY own DESC, network_key) AS leading_network,
       max(own) * 100 / stations_open AS leader_share_pct,
       sum(own * own)::DOUBLE * 10000 / stations_open / stations_open AS hhi
FROM by_network
GROUP BY state_fips
