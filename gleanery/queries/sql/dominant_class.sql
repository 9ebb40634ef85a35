SELECT download_repository_folder AS repository, type AS project_type,
    (sum(count(*)) OVER kind)::BIGINT AS n_projects, primary_class AS dominant_class,
    count(*) AS n_dominant, left(primary_class, 38) AS table_label
FROM projects
GROUP BY download_repository_folder, type, primary_class
WINDOW kind AS (PARTITION BY download_repository_folder, type)
QUALIFY row_number() OVER (kind ORDER BY count(*) DESC, primary_class) = 1
