WITH numbered AS (
    SELECT *, (row_number() OVER (PARTITION BY project_id ORDER BY id) + 999) // 1000 AS part_no
    FROM project_files
),
parts AS (
    SELECT p.id AS project_id, coalesce(f.part_no, 1)::INT AS part_no, p.project_url, p.title,
        list(f.file_name ORDER BY f.id) FILTER (f.id IS NOT NULL) AS files
    FROM projects p LEFT JOIN numbered f ON f.project_id = p.id
    GROUP BY ALL
),
licensed AS (
    SELECT project_id, 1 AS part_no, list(license ORDER BY id) AS licenses
    FROM project_licenses GROUP BY project_id
),
tagged AS (
    SELECT project_id, 1 AS part_no, list(keyword ORDER BY id) AS keywords
    FROM project_keywords GROUP BY project_id
),
credited AS (
    SELECT project_id, 1 AS part_no, list(name ORDER BY id) AS people
    FROM person_roles GROUP BY project_id
)
SELECT project_id, part_no, (count(*) OVER (PARTITION BY project_id))::INT AS n_parts,
    project_url, title, coalesce(files, []) AS files, coalesce(licenses, []) AS licenses,
    coalesce(keywords, []) AS keywords, coalesce(people, []) AS people
FROM parts
LEFT JOIN licensed USING (project_id, part_no)
LEFT JOIN tagged USING (project_id, part_no)
LEFT JOIN credited USING (project_id, part_no)
