-- uses: projects_table, child_counts
SELECT record_id, repository_id, type AS project_type, title AS project_title, primary_class,
    coalesce(secondary_class, '') AS secondary_class, n_files AS no_project_files
FROM projects_table JOIN child_counts USING (record_id)
