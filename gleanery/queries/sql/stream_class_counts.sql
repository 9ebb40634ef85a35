-- uses: staged, project_type, classify_industry, label_industry
SELECT source, type AS project_type, primary_class, count(*) AS n_projects,
    count(*) FILTER (is_fallback) AS n_fallback, max(fetched_at) AS last_fetched_at
FROM staged
JOIN project_type USING (record_id)
JOIN classify_industry USING (record_id)
JOIN label_industry USING (record_id)
GROUP BY source, type, primary_class
