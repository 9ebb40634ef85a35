-- uses: parsed_replies
SELECT response_id, source, lookup_key, fetched_at,
    [
        entry ->> '$.name'
        FOR entry IN json_extract(document, '$[*]')
        IF json_type(entry, '$.name') = 'VARCHAR' AND (entry ->> '$.type') = 'file'
    ] AS files
FROM parsed_replies JOIN harvest_sources USING (source)
WHERE kind = 'files' AND api_format = 'github' AND document IS NOT NULL
