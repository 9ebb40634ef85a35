SELECT repository_id, primary_class, count(*) AS n_projects FROM projects GROUP BY ALL
