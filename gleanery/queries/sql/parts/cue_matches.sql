-- uses: staged, normalize_keywords, rule_cues
WITH texts AS (
    SELECT record_id,
        lower(concat(title, ' ', description, ' ', array_to_string(keywords, ' '))) AS text
    FROM staged JOIN normalize_keywords USING (record_id)
)
SELECT * FROM texts JOIN rule_cues
    ON CASE WHEN contains(text, split_part(cue, '_', 1)) THEN regexp_matches(text, pattern) END
