-- uses: catalog_summary, dominant_class, repository_findings, top_classes, histogram_series
WITH lines AS (
    SELECT 'summary' AS section, n_projects, n_repositories AS n_distinct FROM catalog_summary
    UNION ALL BY NAME
    SELECT 'overview' AS section, repository, project_type, n_projects, table_label AS label
    FROM dominant_class
    UNION ALL BY NAME
    SELECT 'findings' AS section, repository_id, repository, n_projects, n_classes AS n_distinct,
        f.dominant_class AS label
    FROM repository_findings f
    UNION ALL BY NAME
    SELECT 'ranking' AS section, repository_id, repository, class_rank, n_projects, table_label AS label
    FROM repository_list JOIN top_classes USING (repository_id)
    UNION ALL BY NAME
    SELECT 'chart' AS section, repository_id, repository, class_rank, n_projects, h.short_label AS label
    FROM repository_list JOIN histogram_series h USING (repository_id)
)
SELECT section,
    row_number() OVER (
        PARTITION BY section ORDER BY repository_id, repository, project_type, class_rank
    ) AS line_no,
    repository_id, repository, project_type, class_rank, n_projects, n_distinct, label
FROM lines
