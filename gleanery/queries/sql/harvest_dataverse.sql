-- uses: built_projects
SELECT row_number() OVER (ORDER BY p.id) AS id, source, project_url, title, type, primary_class,
    secondary_class, license, file_names, keywords, people
FROM built_projects p
WHERE api_format = 'dataverse'
