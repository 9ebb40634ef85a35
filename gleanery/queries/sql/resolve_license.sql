-- uses: sound_hits
WITH located AS (
    SELECT *,
        CASE WHEN api_format = 'github' THEN '$.license.spdx_id'
            WHEN api_format = 'dataverse' THEN '$.license'
            WHEN json_type(hit, '$.metadata.license') = 'ARRAY' THEN '$.metadata.license[0].id'
            ELSE '$.metadata.license.id' END AS path,
        coalesce(hit ->> path, '') AS stated,
        api_format <> 'github' AND NOT json_exists(hit, path) AS assumed
    FROM sound_hits
)
SELECT response_id, hit_pos, api_format,
    CASE WHEN assumed THEN 'CC-BY'
        WHEN stated = '' THEN 'unknown'
        WHEN api_format = 'github' AND stated IN ('NOASSERTION', 'none') THEN 'unknown'
        ELSE stated END AS license,
    assumed AS license_imputed
FROM located
