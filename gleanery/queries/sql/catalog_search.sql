-- uses: datasets
WITH texts AS (
    SELECT id, regexp_extract_all(lower(title || ' ' || description), '[\p{L}\p{N}]+') AS words,
        len(words) / avg(len(words)) OVER () AS relative_length, count(*) OVER () AS n_texts
    FROM datasets
),
postings AS (
    SELECT id, token, relative_length, n_texts, count(*) AS f, count(*) OVER (PARTITION BY token) AS n
    FROM (SELECT *, unnest(words) AS token FROM texts)
    GROUP BY id, token, relative_length, n_texts
),
asked AS (
    SELECT DISTINCT query_string,
        unnest(regexp_extract_all(lower(query_string), '[\p{L}\p{N}]+')) AS token
    FROM search_terms
),
scored AS (
    SELECT query_string, id, round(sum(
        ln(1 + (n_texts - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * relative_length))
    ), 9) AS score
    FROM asked JOIN postings USING (token)
    GROUP BY ALL
)
SELECT query_string,
    (row_number() OVER (PARTITION BY query_string ORDER BY score DESC, id))::INT AS hit_rank,
    id AS project_id, score
FROM scored
QUALIFY hit_rank <= 20
