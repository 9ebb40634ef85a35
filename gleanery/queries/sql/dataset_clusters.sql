WITH RECURSIVE marks AS (
    SELECT id, 'url ' || project_url AS mark FROM projects WHERE project_url <> ''
    UNION ALL
    SELECT id, 'doi ' || regexp_replace(lower(doi), '^doi:', '') FROM projects
    WHERE lower(doi) NOT IN ('', 'doi:')
),
spokes AS (SELECT id, min(id) OVER (PARTITION BY mark) AS hub FROM marks),
links (id, neighbour) AS (SELECT id, hub FROM spokes UNION SELECT hub, id FROM spokes),
reached (id, origin) AS (
    SELECT id, id FROM projects
    UNION
    SELECT neighbour, origin FROM reached JOIN links USING (id) WHERE origin < neighbour
),
clustered AS (SELECT id, min(origin) AS cluster_id FROM reached GROUP BY id)
SELECT id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size,
    count(DISTINCT download_repository_folder) OVER (PARTITION BY cluster_id) AS n_sources
FROM clustered JOIN projects USING (id)
