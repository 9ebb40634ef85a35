-- uses: counted_projects
SELECT id, project_url, count(*) OVER dataset AS n_hits,
    count(DISTINCT query_string) OVER dataset AS n_terms,
    min(download_date) OVER dataset AS first_seen, n_files, n_licenses, n_keywords, n_people
FROM counted_projects
WINDOW dataset AS (PARTITION BY url, if(url IS NULL, id, NULL))
QUALIFY row_number() OVER (dataset ORDER BY download_date DESC, id DESC) = 1
