SELECT *, download_repository_folder AS source
FROM projects
WHERE project_url <> ''
QUALIFY row_number() OVER (PARTITION BY project_url ORDER BY download_date DESC, id DESC) = 1
