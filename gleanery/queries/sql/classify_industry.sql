-- uses: cue_matches, project_type
WITH first_rules AS (
    SELECT record_id, division, min(rule_ord) AS first_rule FROM cue_matches GROUP BY ALL
),
ranked AS (
    SELECT record_id, list(division ORDER BY first_rule) AS codes FROM first_rules GROUP BY ALL
)
SELECT record_id,
    coalesce(codes[1], if(type IN ('QDA_PROJECT', 'QD_PROJECT'), '72', '82')) AS primary_code,
    codes[2] AS secondary_code, codes IS NULL AS is_fallback
FROM project_type LEFT JOIN ranked USING (record_id)
