-- uses: repository_list, class_distribution
SELECT repository_id, repository, upper(repository) AS heading,
    sum(c.n_projects)::BIGINT AS n_projects, count(*) AS n_classes,
    first(primary_class ORDER BY c.n_projects DESC, primary_class) AS dominant_class
FROM repository_list JOIN class_distribution c USING (repository_id)
GROUP BY repository_id, repository
