-- uses: class_distribution
SELECT repository_id,
    (row_number() OVER (PARTITION BY repository_id ORDER BY n_projects DESC, primary_class))::INT
        AS class_rank,
    primary_class, n_projects, left(primary_class, 98) AS table_label
FROM class_distribution
QUALIFY class_rank <= 20
