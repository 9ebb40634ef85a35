-- uses: rule_cues, cue_matches
WITH judged AS (
    SELECT rule_ord, cue, record_id,
        NOT regexp_matches(text, '(^|[^\p{L}\p{N}])' || pattern) AS inside_word,
        rule_ord = min(rule_ord) OVER (PARTITION BY record_id) AS deciding
    FROM cue_matches
)
SELECT rule_ord, cue, division, count(record_id) AS n_matched,
    count(*) FILTER (inside_word) AS n_inside_word, count(*) FILTER (deciding) AS n_deciding
FROM rule_cues LEFT JOIN judged USING (rule_ord, cue)
GROUP BY ALL
