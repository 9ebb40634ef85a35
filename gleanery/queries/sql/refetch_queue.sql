-- uses: attempts, mapped_hits, attach_provenance
WITH wanted AS (
    SELECT source, 'search' AS kind, query_string AS target
    FROM search_terms SEMI JOIN harvest_sources USING (source)
    UNION
    SELECT source, 'files', lookup_key
    FROM mapped_hits JOIN attach_provenance USING (response_id)
    WHERE lookup_key IS NOT NULL
),
tried AS (SELECT *, if(kind = 'search', query_string, lookup_key) AS target FROM attempts)
SELECT source, kind, target, count(response_id) AS n_attempts,
    last(outcome ORDER BY fetched_at, response_id) AS last_outcome,
    count(*) FILTER (outcome = 'ok') > 0 AS ever_ok
FROM wanted LEFT JOIN tried USING (source, kind, target)
GROUP BY source, kind, target
HAVING last_outcome IS DISTINCT FROM 'ok'
