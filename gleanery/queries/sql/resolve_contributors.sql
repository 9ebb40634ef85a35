WITH named AS (
    SELECT r.id, r.name, r.project_id, p.download_repository_folder AS source,
        array_to_string(regexp_extract_all(lower(r.name), '[\p{L}\p{N}]+'), ' ') AS person_key,
        count(DISTINCT r.project_id) OVER (PARTITION BY r.name) AS n_spelled
    FROM person_roles r JOIN projects p ON p.id = r.project_id
)
SELECT person_key, min(id) AS person_id, first(name ORDER BY n_spelled DESC, name) AS name,
    list_sort(list(DISTINCT name)) AS spellings,
    count(DISTINCT project_id) AS n_projects, count(DISTINCT source) AS n_sources
FROM named
WHERE person_key NOT IN ('', 'unknown')
GROUP BY person_key
