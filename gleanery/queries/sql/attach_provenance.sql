SELECT response_id, source, query_string, fetched_at,
    repository_id, repository_url, api_format, source_ord, term_ord
FROM api_responses JOIN harvest_sources USING (source) JOIN search_terms USING (source, query_string)
WHERE kind = 'search'
