SELECT count(*) AS n_projects, count(DISTINCT repository_id) AS n_repositories FROM projects
