-- uses: listed_labels
WITH used AS (
    SELECT id, true AS is_primary, primary_class AS label FROM projects
    UNION ALL SELECT id, false, secondary_class FROM projects WHERE secondary_class IS NOT NULL
),
placed (level, section, division, id, is_primary) AS (
    SELECT 'division', section, division, id, is_primary FROM listed_labels LEFT JOIN used USING (label)
    UNION ALL SELECT 'section', section, '', id, is_primary FROM listed_labels LEFT JOIN used USING (label)
    UNION ALL SELECT 'unlisted', '', '', id, is_primary FROM used ANTI JOIN listed_labels USING (label)
    UNION ALL SELECT 'total', '', '', id, is_primary FROM used
    UNION ALL SELECT unnest(['unlisted', 'total']), '', '', NULL, NULL
)
SELECT level, section, division, count(*) FILTER (is_primary) AS n_primary,
    count(*) FILTER (NOT is_primary) AS n_secondary, count(DISTINCT id) AS n_either
FROM placed
GROUP BY ALL
