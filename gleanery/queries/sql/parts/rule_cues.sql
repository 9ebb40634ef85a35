SELECT DISTINCT rule_ord, division, cue, replace(regexp_escape(cue), '_', '.') AS pattern
FROM (SELECT rule_ord, division, unnest(cues) AS cue FROM class_rules)
WHERE cue <> ''
