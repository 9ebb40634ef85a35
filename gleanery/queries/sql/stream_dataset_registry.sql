-- uses: staged
SELECT project_url, min(fetched_at) AS first_seen,
    first(query_string ORDER BY fetched_at, record_id) AS first_query, max(fetched_at) AS last_seen,
    last(record_id ORDER BY fetched_at, record_id) AS last_record_id,
    last(title ORDER BY fetched_at, record_id) AS title,
    last(license ORDER BY fetched_at, record_id) AS license, count(*) AS n_hits
FROM staged
WHERE project_url <> ''
GROUP BY project_url
