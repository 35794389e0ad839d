SELECT state_fips, timezone('UTC', updated_at)::DATE AS change_day, count() AS deliveries,
       count() FILTER (status_code = 'T') AS unavailable_deliveries,
       count() FILTER (delay > 172800) AS late_deliveries,
       max(delay) AS max_delay_seconds
FROM (SELECT *, (epoch_us(received_at) - epoch_us(updated_at)) // 1000000 AS delay FROM station_updates)
JOIN dim_states ON state_abbr = upper(state)
WHERE updated_at IS NOT NULL
GROUP BY ALL
