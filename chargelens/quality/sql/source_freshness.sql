WITH newest(source, newest_at, warn_days, error_days) AS (
    SELECT 'stations', max(updated_at), 2, 7 FROM stations
    UNION ALL
    SELECT 'state_population', timezone('UTC', max(loaded_at)), 400, 730 FROM state_population
)
SELECT source, newest_at,
       (epoch_us(TIMESTAMP '2026-05-04') - epoch_us(newest_at)) // 1000000 AS age_seconds,
       CASE WHEN age_seconds <= warn_days * 86400 THEN 'pass'
            WHEN age_seconds <= error_days * 86400 THEN 'warn'
            ELSE 'error' END AS status
FROM newest
