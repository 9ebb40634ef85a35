-- uses: sound_hits
SELECT response_id, hit_pos,
    coalesce(hit ->> '$.metadata.title', 'Untitled') AS title,
    regexp_replace(coalesce(hit ->> '$.metadata.description', ''), '<[^>]+>', '', 'g') AS description,
    repository_url || 'record/'
        || coalesce(hit ->> '$.id', if(json_exists(hit, '$.id'), 'None', '')) AS project_url,
    coalesce(hit ->> '$.metadata.doi', '') AS doi,
    if(json_exists(hit, '$.metadata.publication_date'), hit ->> '$.metadata.publication_date', '')
        AS upload_date,
    if(json_exists(hit, '$.metadata.language'), hit ->> '$.metadata.language', 'en') AS language,
    coalesce(array_to_string(hit ->> '$.metadata.keywords[*]', ', '), '') AS keywords_raw,
    [
        if(json_exists(creator, '$.name'), creator ->> '$.name', 'Unknown')
        FOR creator IN json_extract(hit, '$.metadata.creators[*]')
    ] AS creators,
    [coalesce(file ->> '$.key', 'file') FOR file IN json_extract(hit, '$.files[*]')] AS files
FROM sound_hits
WHERE api_format = 'zenodo'
