SELECT DISTINCT name, project_id FROM person_roles WHERE name NOT IN ('', 'Unknown')
