-- uses: sound_hits
SELECT response_id, hit_pos,
    nullif(hit ->> '$.global_id', '') AS lookup_key,
    coalesce(hit ->> '$.name', 'Untitled') AS title,
    coalesce(hit ->> '$.description', '') AS description,
    if(json_exists(hit, '$.url'), hit ->> '$.url', '') AS project_url,
    coalesce(hit ->> '$.global_id', '') AS doi,
    left(coalesce(hit ->> '$.published_at', ''), 10) AS upload_date,
    'en' AS language,
    coalesce(array_to_string(hit ->> '$.subjects[*]', ', '), '') AS keywords_raw,
    [if(json_exists(hit, '$.authors[0]'), hit ->> '$.authors[0]', 'Unknown')] AS creators
FROM sound_hits
WHERE api_format = 'dataverse'
