-- uses: write_catalog, stored_rows
WITH sizes AS (
    SELECT table_name AS output_name, n_rows AS rows_before,
        (SELECT count(*) FROM stored_rows r WHERE r.table_name = w.table_name) AS rows_after
    FROM write_catalog w
)
SELECT *, rows_after AS rows_stored FROM sizes
UNION ALL
SELECT 'sheet', rows_before, rows_after, rows_after FROM sizes WHERE output_name = 'projects'
