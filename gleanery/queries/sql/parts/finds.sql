SELECT DISTINCT download_repository_folder AS source, query_string, project_url AS url
FROM projects
WHERE project_url <> ''
