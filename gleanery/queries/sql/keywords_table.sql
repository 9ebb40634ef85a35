-- uses: normalize_keywords
SELECT record_id, (generate_subscripts(keywords, 1) - 1)::INT AS keyword_pos,
    unnest(keywords) AS keyword
FROM normalize_keywords
