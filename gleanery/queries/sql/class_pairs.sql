SELECT primary_class, coalesce(p.secondary_class, '') AS secondary_class, count(*) AS n_projects,
    count(DISTINCT nullif(project_url, '')) AS n_datasets,
    count(*) / sum(count(*)) OVER (PARTITION BY primary_class) AS share
FROM projects p
GROUP BY 1, 2
