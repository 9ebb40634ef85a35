-- uses: datasets
WITH used AS (
    SELECT project_id, keyword, count(*) OVER (PARTITION BY keyword) AS n
    FROM project_keywords JOIN datasets d ON d.id = project_id
    GROUP BY project_id, keyword
)
SELECT a.keyword AS keyword_a, b.keyword AS keyword_b, count(*) AS n_both, a.n AS n_a, b.n AS n_b,
    count(*) * (SELECT count(*) FROM datasets) / (a.n * b.n) AS lift
FROM used a JOIN used b USING (project_id)
WHERE a.keyword < b.keyword
GROUP BY a.keyword, b.keyword, a.n, b.n
HAVING count(*) >= 3
