-- uses: sound_hits
SELECT response_id, hit_pos,
    nullif(hit ->> '$.owner.login', '') || '/' || nullif(hit ->> '$.name', '') AS lookup_key,
    coalesce(hit ->> '$.name', '') AS title,
    coalesce(hit ->> '$.description', '') AS description,
    if(json_exists(hit, '$.html_url'), hit ->> '$.html_url', '') AS project_url,
    '' AS doi,
    left(coalesce(hit ->> '$.updated_at', ''), 10) AS upload_date,
    coalesce(nullif(hit ->> '$.language', ''), 'unknown') AS language,
    if(json_exists(hit, '$.topics[0]'), array_to_string(hit ->> '$.topics[*]', ', '), query_string)
        AS keywords_raw,
    [if(json_exists(hit, '$.owner.login'), hit ->> '$.owner.login', 'Unknown')] AS creators
FROM sound_hits
WHERE api_format = 'github'
