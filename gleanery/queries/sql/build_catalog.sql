-- uses: built_projects
SELECT * EXCLUDE (record_id, file_names, keywords, people, response_id, hit_pos, source, api_format)
FROM built_projects
