-- uses: staged, project_type, label_industry, project_folder
SELECT record_id, query_string, repository_id, repository_url, project_url, 'v1.0' AS version, type,
    primary_class, secondary_class, primary_class AS class, left(title, 500) AS title,
    left(coalesce(description, ''), 1000) AS description, language, coalesce(doi, '') AS doi,
    upload_date, date_trunc('second', fetched_at) AS download_date,
    source AS download_repository_folder, download_project_folder,
    'v1' AS download_version_folder, 'API' AS download_method
FROM staged
JOIN project_type USING (record_id)
JOIN label_industry USING (record_id)
JOIN project_folder USING (record_id)
