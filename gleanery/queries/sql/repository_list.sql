SELECT DISTINCT repository_id, download_repository_folder AS repository FROM projects
