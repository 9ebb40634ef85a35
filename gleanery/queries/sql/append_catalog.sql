-- uses: stored_rows, write_catalog
WITH grown AS (
    SELECT table_name, n_rows,
        (SELECT count(*) FROM stored_rows s WHERE s.table_name = w.table_name) AS rows_before,
        coalesce(if(
            table_name = 'projects',
            (SELECT max(project_id) FROM stored_rows),
            (SELECT max(id) FROM stored_rows s WHERE s.table_name = w.table_name)
        ), 0) AS last_id
    FROM write_catalog w
)
SELECT table_name, rows_before, n_rows AS rows_added, rows_before + n_rows AS rows_after,
    if(n_rows > 0, last_id + 1, NULL) AS first_new_id,
    if(n_rows > 0, last_id + n_rows, NULL) AS last_new_id
FROM grown
