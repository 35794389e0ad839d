-- uses: stg_stations
SELECT 'status_code' AS column_name, status_code AS bad_value, count() AS row_count
FROM stg_stations WHERE status_code NOT IN ('E', 'P', 'T') GROUP BY status_code
UNION ALL
SELECT 'access_code', access_code, count()
FROM stg_stations WHERE access_code <> 'public' GROUP BY access_code
