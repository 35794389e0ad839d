SELECT DISTINCT ON (id) *
FROM (SELECT *, count() OVER (PARTITION BY id) AS row_count FROM stations)
ORDER BY updated_at DESC NULLS LAST, COLUMNS(*) DESC NULLS LAST
