-- uses: staged
WITH lists AS (
    SELECT record_id, [name FOR name IN files IF name IS NOT NULL] AS names FROM staged
),
listed AS (
    SELECT record_id, generate_subscripts(names, 1) - 1 AS place, unnest(names) AS file_name
    FROM lists
),
suffixed AS (
    SELECT *, lower(regexp_extract(file_name, '(?:^|/)\.*[^./][^/]*\.([^./]*)\z', 1)) AS suffix
    FROM listed
)
SELECT record_id, place::INT AS file_pos,
    CASE WHEN suffix IN ('atlproj', 'f4p', 'max', 'mx', 'mx24', 'nud', 'nvp', 'qda', 'qde', 'qdpx',
            'refi') THEN 'ANALYSIS_DATA'
        WHEN suffix IN ('csv', 'doc', 'docx', 'jpeg', 'jpg', 'mp3', 'mp4', 'odt', 'pdf', 'png',
            'rtf', 'tsv', 'txt', 'wav', 'xls', 'xlsx') THEN 'PRIMARY_DATA'
        ELSE 'ADDITIONAL_DATA' END AS class,
    file_name, if(suffix = '', 'unknown', suffix) AS file_type, 'SUCCEEDED' AS status
FROM suffixed
