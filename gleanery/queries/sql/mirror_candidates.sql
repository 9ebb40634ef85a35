-- uses: datasets
WITH titles AS (
    SELECT id, source, list_distinct(regexp_extract_all(lower(title), '[\p{L}\p{N}]+')) AS words
    FROM datasets
),
used AS (
    SELECT id, source, len(words) AS size, unnest(words) AS token FROM titles WHERE len(words) >= 4
)
SELECT a.id AS id_a, b.id AS id_b, count(*) / (a.size + b.size - count(*)) AS similarity
FROM used a JOIN used b USING (token)
WHERE a.id < b.id AND a.source <> b.source
GROUP BY a.id, b.id, a.size, b.size
HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
