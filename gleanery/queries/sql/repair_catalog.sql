-- uses: stored_rows
WITH sound AS (
    SELECT p.id, p.class, primary_class, secondary_class, type,
        CASE WHEN bool_or(f.class = 'ANALYSIS_DATA') THEN 'QDA_PROJECT'
            WHEN bool_or(f.class = 'PRIMARY_DATA') THEN 'QD_PROJECT' ELSE 'OTHER_PROJECT' END AS implied
    FROM projects p
    JOIN project_files f ON f.project_id = p.id
    GROUP BY ALL
)
SELECT table_name, id AS row_id, 'set_aside' AS action, NULL AS old_value, NULL AS new_value
FROM stored_rows r
WHERE project_id NOT IN (SELECT id FROM sound)
    OR (table_name = 'project_licenses'
        AND id > (SELECT min(id) FROM project_licenses WHERE project_id = r.project_id))
UNION ALL
SELECT 'projects', id, 'add_license', NULL, NULL
FROM sound WHERE id NOT IN (SELECT project_id FROM project_licenses)
UNION ALL
SELECT 'projects', id, 'set_class', class, primary_class FROM sound WHERE class <> primary_class
UNION ALL
SELECT 'projects', id, 'set_secondary_class', secondary_class, NULL
FROM sound WHERE secondary_class = primary_class
UNION ALL
SELECT 'projects', id, 'set_type', type, implied FROM sound WHERE type <> implied
