-- uses: staged, files_table, keywords_table, person_roles_table
SELECT record_id,
    (SELECT count(*) FROM files_table c WHERE c.record_id = s.record_id) AS n_files,
    (SELECT count(*) FROM keywords_table c WHERE c.record_id = s.record_id) AS n_keywords,
    (SELECT count(*) FROM person_roles_table c WHERE c.record_id = s.record_id) AS n_people
FROM staged s
