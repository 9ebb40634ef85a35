SELECT 'projects' AS table_name, id, id AS project_id FROM projects
UNION ALL SELECT 'project_files', id, project_id FROM project_files
UNION ALL SELECT 'project_licenses', id, project_id FROM project_licenses
UNION ALL SELECT 'project_keywords', id, project_id FROM project_keywords
UNION ALL SELECT 'person_roles', id, project_id FROM person_roles
