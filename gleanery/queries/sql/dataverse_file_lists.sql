-- uses: parsed_replies
SELECT response_id, source, lookup_key, fetched_at,
    [
        entry ->> '$'
        FOR entry IN json_extract(document, '$.data.latestVersion.files[*].dataFile.filename')
        IF json_type(entry) = 'VARCHAR' AND (entry ->> '$') <> ''
    ] AS files
FROM parsed_replies JOIN harvest_sources USING (source)
WHERE kind = 'files' AND api_format = 'dataverse' AND document IS NOT NULL
