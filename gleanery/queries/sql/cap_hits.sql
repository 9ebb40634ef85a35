-- uses: all_hits
WITH titled AS (
    SELECT *, json_extract(hit, if(api_format = 'zenodo', '$.metadata.title', '$.name')) AS stated
    FROM all_hits
)
SELECT response_id, hit_pos, source, hits_on_page,
    CASE WHEN json_type(stated) = 'VARCHAR' THEN stated ->> '$' END AS title
FROM titled
WHERE hit_pos < 20
