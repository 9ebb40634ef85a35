-- uses: rule_cues, listed_labels
WITH texts AS MATERIALIZED (
    SELECT id, lower(concat(title, ' ', description, ' ', (
        SELECT string_agg(keyword, ' ' ORDER BY k.id) FROM project_keywords k WHERE project_id = p.id
    ))) AS text
    FROM projects p
),
first_rules AS (
    SELECT id, division, min(rule_ord) AS first_rule
    FROM texts JOIN rule_cues
        ON CASE WHEN contains(text, split_part(cue, '_', 1)) THEN regexp_matches(text, pattern) END
    GROUP BY ALL
),
coded AS (
    SELECT id, primary_class AS old_primary, secondary_class AS old_secondary,
        coalesce(
            (SELECT list(division ORDER BY first_rule) FROM first_rules r WHERE r.id = p.id),
            [if(type IN ('QDA_PROJECT', 'QD_PROJECT'), '72', '82')]
        ) AS codes
    FROM projects p
)
SELECT id, old_primary, coalesce(p.label, 'Div ' || codes[1] || ' - Unknown') AS new_primary,
    old_secondary, coalesce(s.label, 'Div ' || codes[2] || ' - Unknown') AS new_secondary
FROM coded
LEFT JOIN listed_labels p ON p.division = codes[1]
LEFT JOIN listed_labels s ON s.division = codes[2]
WHERE old_primary <> new_primary OR old_secondary IS DISTINCT FROM new_secondary
