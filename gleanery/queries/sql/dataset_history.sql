-- uses: staged
WITH compared AS (
    SELECT *,
        (title IS DISTINCT FROM lag(title) OVER in_time)
            OR (license IS DISTINCT FROM lag(license) OVER in_time)
            OR (files IS DISTINCT FROM lag(files) OVER in_time) AS starts,
        row_number() OVER in_time AS place, count(*) OVER (PARTITION BY project_url) AS sightings
    FROM staged
    WHERE project_url <> ''
    WINDOW in_time AS (PARTITION BY project_url ORDER BY fetched_at, record_id)
)
SELECT project_url, (row_number() OVER in_time)::INT AS version_no, title, license,
    coalesce(list_count(files), 0) AS n_files, fetched_at AS valid_from,
    lead(fetched_at) OVER in_time AS valid_to,
    coalesce(lead(place) OVER in_time, sightings + 1) - place AS n_sightings
FROM compared
WHERE starts
WINDOW in_time AS (PARTITION BY project_url ORDER BY place)
