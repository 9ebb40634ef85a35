SELECT *, download_repository_folder AS source, nullif(project_url, '') AS url,
    (SELECT count(*) FROM project_files WHERE project_id = p.id) AS n_files,
    (SELECT count(*) FROM project_licenses WHERE project_id = p.id) AS n_licenses,
    (SELECT count(*) FROM project_keywords WHERE project_id = p.id) AS n_keywords,
    (SELECT count(*) FROM person_roles WHERE project_id = p.id) AS n_people
FROM projects p
