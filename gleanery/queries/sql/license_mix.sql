-- uses: counted_projects
WITH licensed AS (
    SELECT *, coalesce(
        (SELECT lower(arg_min(license, l.id)) FROM project_licenses l WHERE project_id = p.id), 'unknown'
    ) AS license
    FROM counted_projects p
)
SELECT source, license, count(*) AS n_projects,
    count(*) FILTER (type = 'QDA_PROJECT') AS n_qda_projects, sum(n_files)::BIGINT AS n_files,
    count(*) / sum(count(*)) OVER (PARTITION BY source) AS share
FROM licensed
GROUP BY source, license
