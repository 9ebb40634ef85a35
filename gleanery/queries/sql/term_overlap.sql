-- uses: finds
WITH sized AS (SELECT *, count(*) OVER (PARTITION BY source, query_string) AS size FROM finds)
SELECT source, a.query_string AS term_a, b.query_string AS term_b, count(*) AS n_shared,
    count(*) / (a.size + b.size - count(*)) AS jaccard
FROM sized a JOIN sized b USING (source, url)
WHERE a.query_string < b.query_string
GROUP BY source, a.query_string, b.query_string, a.size, b.size
