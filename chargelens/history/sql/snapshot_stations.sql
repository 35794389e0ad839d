-- uses: snapshot_calendar
SELECT *
FROM (
    SELECT DISTINCT ON (snapshot_date, id) *
    FROM station_snapshots
    ORDER BY updated_at DESC NULLS LAST, COLUMNS(*) DESC NULLS LAST
)
JOIN snapshot_calendar USING (snapshot_date)
