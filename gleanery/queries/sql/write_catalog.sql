-- uses: staged, files_table, licenses_table, keywords_table, person_roles_table
WITH sizes (table_name, n_rows, n_projects) AS (
    SELECT 'projects', count(*), count(DISTINCT record_id) FROM staged
    UNION ALL SELECT 'project_files', count(*), count(DISTINCT record_id) FROM files_table
    UNION ALL SELECT 'project_licenses', count(*), count(DISTINCT record_id) FROM licenses_table
    UNION ALL SELECT 'project_keywords', count(*), count(DISTINCT record_id) FROM keywords_table
    UNION ALL SELECT 'person_roles', count(*), count(DISTINCT record_id) FROM person_roles_table
)
SELECT *, n_rows AS max_id FROM sizes
