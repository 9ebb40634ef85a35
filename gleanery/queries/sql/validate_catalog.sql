-- uses: stored_rows, counted_projects, listed_labels
WITH implied AS (
    SELECT project_id AS id,
        CASE WHEN bool_or(class = 'ANALYSIS_DATA') THEN 'QDA_PROJECT'
            WHEN bool_or(class = 'PRIMARY_DATA') THEN 'QD_PROJECT' ELSE 'OTHER_PROJECT' END AS type
    FROM project_files
    GROUP BY project_id
),
problems AS (
    SELECT id, 'no_files' FROM counted_projects WHERE n_files = 0
    UNION ALL SELECT id, 'license_count' FROM counted_projects WHERE n_licenses <> 1
    UNION ALL SELECT id, 'class_copy' FROM projects WHERE class <> primary_class
    UNION ALL SELECT id, 'secondary_repeats' FROM projects WHERE secondary_class = primary_class
    UNION ALL SELECT id, 'wrong_type' FROM projects p JOIN implied i USING (id) WHERE p.type <> i.type
    UNION ALL
    SELECT DISTINCT id, 'unknown_label'
    FROM (SELECT id, unnest([primary_class, secondary_class]) AS label FROM projects)
    ANTI JOIN listed_labels USING (label)
    WHERE label IS NOT NULL
)
SELECT table_name, id AS row_id, 'orphan' AS problem
FROM stored_rows
WHERE project_id NOT IN (SELECT id FROM projects)
UNION ALL
SELECT 'projects', * FROM problems
