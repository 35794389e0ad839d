-- uses: csv_rows
WITH loadable AS (
    SELECT revision_id FROM csv_rows
    WHERE file_name = 'states.csv'
    GROUP BY revision_id
    HAVING bool_and(if(is_header,
        cells IS NOT DISTINCT FROM ['state_fips', 'state_name', 'state_abbr', 'census_region'],
        len(cells) = 4))
)
SELECT cells[1] AS state_fips, cells[2] AS state_name, cells[3] AS state_abbr,
       cells[4] AS census_region
FROM csv_rows
WHERE NOT is_header AND revision_id = (SELECT max(revision_id) FROM loadable)
