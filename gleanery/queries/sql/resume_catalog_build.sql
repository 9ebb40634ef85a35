-- uses: built_projects
SELECT source, if(source_ord = (SELECT min(source_ord) FROM harvest_sources), 1, 2) AS finished_in_run,
    count(id) AS n_projects, coalesce(sum(n_files), 0)::BIGINT AS n_files,
    coalesce(sum(n_keywords), 0)::BIGINT AS n_keywords, coalesce(sum(n_people), 0)::BIGINT AS n_people,
    min(id) AS first_id, max(id) AS last_id
FROM harvest_sources LEFT JOIN built_projects USING (source)
GROUP BY source, source_ord
