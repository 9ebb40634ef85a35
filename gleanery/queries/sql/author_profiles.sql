-- uses: members, counted_projects
WITH works AS (
    SELECT *, count(*) OVER (PARTITION BY name, primary_class) AS in_class
    FROM members JOIN counted_projects ON id = project_id
),
company AS (
    SELECT a.name, count(DISTINCT b.name) - 1 AS n_coauthors
    FROM works a JOIN works b USING (project_id)
    GROUP BY a.name
)
SELECT name, count(*) AS n_projects, count(DISTINCT url) AS n_datasets,
    count(DISTINCT source) AS n_sources, count(*) FILTER (type = 'QDA_PROJECT') AS n_qda_projects,
    n_coauthors, first(primary_class ORDER BY in_class DESC, primary_class) AS main_class
FROM works JOIN company USING (name)
GROUP BY name, n_coauthors
