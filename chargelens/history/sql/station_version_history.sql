-- uses: snapshot_stations
WITH tracked AS (
    SELECT id, step, snapshot_date, next_date, state, status_code, ev_network,
           list_sum([0, ev_level1_evse_num, ev_level2_evse_num, ev_dc_fast_num])::BIGINT AS total_ports
    FROM snapshot_stations
), islands AS (
    SELECT *, step - row_number() OVER (
                  PARTITION BY id, state, status_code, ev_network, total_ports ORDER BY step) AS island
    FROM tracked
), versions AS (
    SELECT id, state, status_code, ev_network, total_ports, island,
           min(snapshot_date) AS valid_from, last(next_date ORDER BY step) AS valid_to
    FROM islands
    GROUP BY ALL
)
SELECT id, row_number() OVER (PARTITION BY id ORDER BY valid_from)::INTEGER AS version_number,
       valid_from, valid_to, valid_to IS NULL AS is_current,
       state, status_code, ev_network, total_ports
FROM versions
