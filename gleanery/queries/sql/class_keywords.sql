WITH used AS (
    SELECT DISTINCT primary_class, project_id, keyword
    FROM project_keywords JOIN projects p ON p.id = project_id
),
counted AS (
    SELECT primary_class, keyword, count(*) AS n_projects,
        count(*) * (SELECT count(*) FROM projects) AS observed,
        (SELECT count(*) FROM projects p WHERE p.primary_class = u.primary_class)
            * (SELECT count(*) FROM used k WHERE k.keyword = u.keyword) AS expected
    FROM used u
    GROUP BY primary_class, keyword
)
SELECT primary_class,
    (row_number() OVER (PARTITION BY primary_class ORDER BY n_projects DESC, keyword))::INT
        AS keyword_rank,
    keyword, n_projects, observed / expected AS lift
FROM counted
WHERE n_projects >= 3 AND observed >= 2 * expected
QUALIFY keyword_rank <= 10
