-- uses: staged, child_counts
SELECT record_id, row_number() OVER run AS project_id,
    if(n_files > 0, sum(n_files) OVER run - n_files + 1, NULL)::BIGINT AS first_file_id,
    if(n_keywords > 0, sum(n_keywords) OVER run - n_keywords + 1, NULL)::BIGINT AS first_keyword_id,
    if(n_people > 0, sum(n_people) OVER run - n_people + 1, NULL)::BIGINT AS first_person_id
FROM staged
JOIN child_counts USING (record_id)
LEFT JOIN harvest_sources USING (source)
LEFT JOIN search_terms USING (source, query_string)
WINDOW run AS (ORDER BY source_ord NULLS LAST, term_ord NULLS LAST, record_id)
