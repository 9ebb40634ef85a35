WITH RECURSIVE held AS (SELECT DISTINCT project_id, file_type FROM project_files),
bundles AS (
    SELECT DISTINCT project_id, []::VARCHAR[] AS file_types FROM held
    UNION ALL
    SELECT project_id, list_append(file_types, file_type)
    FROM bundles JOIN held USING (project_id)
    WHERE len(file_types) = 0 OR file_type > file_types[-1]
    QUALIFY 100 * count(*) OVER (PARTITION BY file_types, file_type)
        >= greatest(200, (SELECT count(DISTINCT project_id) FROM held))
)
SELECT file_types, len(file_types)::INT AS n_types, count(*) AS n_projects
FROM bundles
WHERE len(file_types) > 0
GROUP BY file_types
