-- uses: members
WITH RECURSIVE people AS (
    SELECT name, count(*) AS n_projects, 1 / count(*) OVER () AS share FROM members GROUP BY name
),
scores AS (
    SELECT 0 AS iteration, name, n_projects, share, share AS score FROM people
    UNION ALL
    SELECT iteration + 1, name, n_projects, share, 0.15 * share + 0.85 * sum(received)
    FROM (
        SELECT *, avg(score / n_projects) OVER (PARTITION BY project_id) AS received
        FROM scores JOIN members USING (name)
        WHERE iteration < 20
    )
    GROUP BY iteration, name, n_projects, share
)
SELECT name, n_projects, score FROM scores WHERE iteration = 20
