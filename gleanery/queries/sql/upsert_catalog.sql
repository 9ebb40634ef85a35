-- uses: staged, projects_table, child_counts, datasets, counted_projects, stored_rows
WITH incoming AS (
    SELECT record_id FROM staged
    WHERE project_url <> ''
    QUALIFY row_number() OVER (PARTITION BY project_url ORDER BY fetched_at DESC, record_id DESC) = 1
),
merged AS (
    SELECT
        coalesce(d.id, (SELECT coalesce(max(project_id), 0) FROM stored_rows)
            + row_number() OVER (PARTITION BY d.id ORDER BY record_id)) AS id,
        project_url, p.title, p.type, p.primary_class, p.download_date, n_files,
        if(d.id IS NULL, 'inserted', 'updated') AS action
    FROM incoming
    JOIN projects_table p USING (record_id)
    JOIN child_counts USING (record_id)
    LEFT JOIN datasets d USING (project_url)
    WHERE d.id IS NULL OR p.download_date > d.download_date
)
FROM merged
UNION ALL
SELECT id, project_url, title, type, primary_class, download_date, n_files, 'kept'
FROM counted_projects ANTI JOIN merged USING (id)
