-- uses: station_refresh_resume, station_feed_backfill
SELECT * EXCLUDE (file_id, record_index, poll_id)
FROM station_feed_backfill
WHERE poll_id = (SELECT max(poll_id) FROM station_refresh_resume WHERE outcome = 'loaded')
