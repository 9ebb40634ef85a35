-- uses: finds
WITH RECURSIVE found AS (SELECT source, query_string, list(url) AS urls FROM finds GROUP BY ALL),
picks AS (
    SELECT DISTINCT source, 0 AS pick_no, '' AS query_string, 0::BIGINT AS n_new,
        []::VARCHAR[] AS covered
    FROM found
    UNION ALL
    SELECT source, pick_no + 1, f.query_string,
        len(list_distinct(covered || urls)) - len(covered) AS gain, list_distinct(covered || urls)
    FROM picks JOIN found f USING (source)
    WHERE gain > 0
    QUALIFY row_number() OVER (PARTITION BY source ORDER BY gain DESC, f.query_string) = 1
)
SELECT source, pick_no, query_string, n_new, len(covered) AS n_covered FROM picks WHERE pick_no > 0
