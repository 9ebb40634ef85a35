-- uses: built_projects
SELECT response_id, hit_pos, source, title, type, primary_class, secondary_class, license,
    n_files, n_keywords, n_people
FROM built_projects
