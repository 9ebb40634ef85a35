-- uses: staged
SELECT record_id,
    'project_' || repository_id || '_' || regexp_replace(lower(left(title, 30)), '[^a-z0-9]', '_', 'g')
        AS download_project_folder
FROM staged
