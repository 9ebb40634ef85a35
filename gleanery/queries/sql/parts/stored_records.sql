-- uses: assign_ids, projects_table, licenses_table, child_counts
SELECT project_id AS id, p.*, license, n_files, n_keywords, n_people,
    array(SELECT file_name FROM files_table c WHERE c.record_id = p.record_id ORDER BY file_pos)
        AS file_names,
    array(SELECT keyword FROM keywords_table c WHERE c.record_id = p.record_id ORDER BY keyword_pos)
        AS keywords,
    array(SELECT name FROM person_roles_table c WHERE c.record_id = p.record_id ORDER BY person_pos)
        AS people
FROM projects_table p
JOIN assign_ids USING (record_id)
JOIN licenses_table USING (record_id)
JOIN child_counts USING (record_id)
