-- uses: parsed_replies, attach_provenance
WITH search_pages AS (
    SELECT p.*,
        CASE api_format
            WHEN 'zenodo' THEN json_extract(document, '$.hits.hits[*]')
            WHEN 'dataverse' THEN json_extract(document, '$.data.items[*]')
            WHEN 'github' THEN json_extract(document, '$.items[*]') END AS hits
    FROM attach_provenance p JOIN parsed_replies USING (response_id)
)
SELECT * EXCLUDE (hits), len(hits)::INT AS hits_on_page,
    (generate_subscripts(hits, 1) - 1)::INT AS hit_pos, unnest(hits) AS hit
FROM search_pages
