WITH lines AS (
    SELECT revision_id, file_name, generate_subscripts(filled, 1) AS line_number, unnest(filled) AS line
    FROM (
        SELECT *, [line FOR line IN string_split_regex(body, '\r?\n') IF line <> ''] AS filled
        FROM reference_files
    )
)
SELECT revision_id, file_name, line_number = 1 AS is_header,
       [nullif(if(cell LIKE '"%"', replace(cell[2:-2], '""', '"'), cell), '')
        FOR cell IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS cells
FROM lines
