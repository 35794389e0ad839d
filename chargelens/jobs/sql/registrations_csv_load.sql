-- uses: csv_rows
WITH loadable AS (
    SELECT revision_id FROM csv_rows
    WHERE file_name = 'registrations.csv'
    GROUP BY revision_id
    HAVING bool_and(if(is_header,
        cells IS NOT DISTINCT FROM ['state_name', 'registration_year', 'bev_count', 'phev_count'],
        len(cells) = 4 AND [cell FOR cell IN cells[2:] IF cell NOT SIMILAR TO '-?\d+'] = []))
)
SELECT cells[1] AS state_name, try_cast(cells[2] AS INTEGER) AS registration_year,
       try_cast(cells[3] AS BIGINT) AS bev_count, try_cast(cells[4] AS BIGINT) AS phev_count
FROM csv_rows
WHERE NOT is_header AND revision_id = (SELECT max(revision_id) FROM loadable)
