-- uses: counted_projects
WITH owned AS (
    SELECT f.class, file_type, project_id, url, source,
        count(*) OVER (PARTITION BY f.class, file_type, project_id) AS in_project
    FROM project_files f JOIN counted_projects p ON p.id = project_id
)
SELECT class AS file_class, file_type, count(*) AS n_files, count(DISTINCT project_id) AS n_projects,
    count(DISTINCT url) AS n_datasets, count(DISTINCT source) AS n_sources,
    first(project_id ORDER BY in_project DESC, project_id) AS top_project_id,
    max(in_project) AS top_project_files
FROM owned
GROUP BY class, file_type
