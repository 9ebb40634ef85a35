-- uses: counted_projects, finds
WITH hits AS (
    SELECT *, (SELECT count(*) FROM finds f WHERE f.source = p.source AND f.url = p.url) AS finders
    FROM counted_projects p
)
SELECT source, query_string, count(id) AS n_hits, count(DISTINCT url) AS n_datasets,
    count(DISTINCT url) FILTER (finders = 1) AS n_exclusive,
    count(DISTINCT url) FILTER (type = 'QDA_PROJECT') AS n_qda_datasets
FROM hits FULL JOIN search_terms USING (source, query_string)
GROUP BY ALL
