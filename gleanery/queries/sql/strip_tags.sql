-- uses: all_hits
WITH described AS (
    SELECT response_id, hit_pos, hit ->> '$.metadata.description' AS html
    FROM all_hits
    WHERE api_format = 'zenodo' AND json_type(hit, '$.metadata.description') = 'VARCHAR'
)
SELECT response_id, hit_pos, regexp_replace(html, '<[^>]+>', '', 'g') AS description,
    (length(html) - length(description))::INT AS chars_removed
FROM described
