-- uses: datasets, stored_records
WITH stored AS (
    SELECT *,
        array(SELECT DISTINCT file_name FROM project_files WHERE project_id = d.id) AS file_set,
        array(SELECT DISTINCT license FROM project_licenses WHERE project_id = d.id) AS license_set,
        array(SELECT DISTINCT keyword FROM project_keywords WHERE project_id = d.id) AS keyword_set,
        array(SELECT DISTINCT name FROM person_roles WHERE project_id = d.id AND name NOT NULL) AS name_set
    FROM datasets d
),
rebuilt AS (
    SELECT *, list_distinct(file_names) AS file_set, [license] AS license_set,
        list_distinct(keywords) AS keyword_set, list_distinct(people) AS name_set
    FROM stored_records
    WHERE project_url <> ''
    QUALIFY row_number() OVER (PARTITION BY project_url ORDER BY download_date DESC, id DESC) = 1
),
compared AS (
    SELECT project_url, o.id AS old_id, n.id AS new_id,
        coalesce(o.file_set, []) AS old_files, coalesce(n.file_set, []) AS new_files,
        list_filter([
            if(o.title IS DISTINCT FROM n.title, 'title', NULL),
            if(o.description IS DISTINCT FROM n.description, 'description', NULL),
            if(o.doi IS DISTINCT FROM n.doi, 'doi', NULL),
            if(o.upload_date IS DISTINCT FROM n.upload_date, 'upload_date', NULL),
            if(o.language IS DISTINCT FROM n.language, 'language', NULL),
            if(o.type IS DISTINCT FROM n.type, 'type', NULL),
            if(o.primary_class IS DISTINCT FROM n.primary_class, 'primary_class', NULL),
            if(o.secondary_class IS DISTINCT FROM n.secondary_class, 'secondary_class', NULL),
            if(list_sort(o.file_set) <> list_sort(n.file_set), 'files', NULL),
            if(list_sort(o.license_set) <> list_sort(n.license_set), 'licenses', NULL),
            if(list_sort(o.keyword_set) <> list_sort(n.keyword_set), 'keywords', NULL),
            if(list_sort(o.name_set) <> list_sort(n.name_set), 'people', NULL)
        ], lambda part: part NOT NULL AND o.id NOT NULL AND n.id NOT NULL) AS changed
    FROM stored o
    FULL JOIN rebuilt n USING (project_url)
)
SELECT project_url, old_id, new_id,
    CASE WHEN old_id IS NULL THEN 'added' WHEN new_id IS NULL THEN 'lost'
        WHEN len(changed) > 0 THEN 'changed' ELSE 'same' END AS status,
    changed,
    len(new_files) - len(list_intersect(old_files, new_files)) AS n_files_added,
    len(old_files) - len(list_intersect(old_files, new_files)) AS n_files_lost
FROM compared
