SELECT download_repository_folder AS repository, type AS project_type, count(*) AS n_projects
FROM projects
GROUP BY ALL
