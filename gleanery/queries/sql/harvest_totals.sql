-- uses: attach_provenance, triage_responses, all_hits, sound_hits
WITH per_term AS (
    SELECT source, query_string,
        (SELECT count(*) FROM attach_provenance p
            WHERE p.source = t.source AND p.query_string = t.query_string) AS searches,
        (SELECT count(*) FROM attach_provenance p JOIN triage_responses USING (response_id)
            WHERE p.source = t.source AND p.query_string = t.query_string
                AND outcome <> 'ok') AS failed,
        (SELECT count(*) FROM all_hits h
            WHERE h.source = t.source AND h.query_string = t.query_string) AS found,
        (SELECT count(*) FROM sound_hits h
            WHERE h.source = t.source AND h.query_string = t.query_string) AS kept
    FROM search_terms t SEMI JOIN harvest_sources USING (source)
)
SELECT ['term', 'source', 'total'][grouping(t.source) + grouping(t.query_string) + 1] AS level,
    coalesce(t.source, '') AS source, coalesce(t.query_string, '') AS query_string,
    coalesce(sum(searches), 0)::BIGINT AS n_searches, coalesce(sum(failed), 0)::BIGINT AS n_failed,
    coalesce(sum(found), 0)::BIGINT AS hits_found, coalesce(sum(kept), 0)::BIGINT AS records_kept
FROM per_term t
GROUP BY ROLLUP (t.source, t.query_string)
