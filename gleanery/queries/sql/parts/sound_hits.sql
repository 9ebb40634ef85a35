-- uses: all_hits
WITH allowed (api_format, path, types) AS (VALUES
    ('zenodo', '$', ['OBJECT']),
    ('zenodo', '$.id', ['BIGINT', 'UBIGINT', 'VARCHAR', 'NULL']),
    ('zenodo', '$.files', ['ARRAY']),
    ('zenodo', '$.files[]', ['OBJECT']),
    ('zenodo', '$.files[].key', ['VARCHAR']),
    ('zenodo', '$.metadata', ['OBJECT']),
    ('zenodo', '$.metadata.title', ['VARCHAR']),
    ('zenodo', '$.metadata.description', ['VARCHAR']),
    ('zenodo', '$.metadata.doi', ['VARCHAR', 'NULL']),
    ('zenodo', '$.metadata.publication_date', ['VARCHAR', 'NULL']),
    ('zenodo', '$.metadata.language', ['VARCHAR', 'NULL']),
    ('zenodo', '$.metadata.keywords', ['ARRAY']),
    ('zenodo', '$.metadata.keywords[]', ['VARCHAR']),
    ('zenodo', '$.metadata.creators', ['ARRAY']),
    ('zenodo', '$.metadata.creators[]', ['OBJECT']),
    ('zenodo', '$.metadata.creators[].name', ['VARCHAR', 'NULL']),
    ('zenodo', '$.metadata.license.id', ['VARCHAR', 'NULL']),
    ('zenodo', '$.metadata.license[0]', ['OBJECT']),
    ('zenodo', '$.metadata.license[0].id', ['VARCHAR', 'NULL']),
    ('dataverse', '$', ['OBJECT']),
    ('dataverse', '$.name', ['VARCHAR']),
    ('dataverse', '$.description', ['VARCHAR', 'NULL']),
    ('dataverse', '$.url', ['VARCHAR', 'NULL']),
    ('dataverse', '$.global_id', ['VARCHAR', 'NULL']),
    ('dataverse', '$.published_at', ['VARCHAR']),
    ('dataverse', '$.license', ['VARCHAR', 'NULL']),
    ('dataverse', '$.subjects', ['ARRAY']),
    ('dataverse', '$.subjects[]', ['VARCHAR']),
    ('dataverse', '$.authors', ['ARRAY', 'NULL']),
    ('dataverse', '$.authors[]', ['VARCHAR', 'NULL']),
    ('github', '$', ['OBJECT']),
    ('github', '$.name', ['VARCHAR']),
    ('github', '$.description', ['VARCHAR', 'NULL']),
    ('github', '$.html_url', ['VARCHAR', 'NULL']),
    ('github', '$.language', ['VARCHAR', 'NULL']),
    ('github', '$.updated_at', ['VARCHAR']),
    ('github', '$.license', ['OBJECT', 'NULL']),
    ('github', '$.license.spdx_id', ['VARCHAR', 'NULL']),
    ('github', '$.owner', ['OBJECT']),
    ('github', '$.owner.login', ['VARCHAR', 'NULL']),
    ('github', '$.topics', ['ARRAY', 'NULL']),
    ('github', '$.topics[]', ['VARCHAR'])
),
nodes AS (
    SELECT response_id, hit_pos, api_format, node.type,
        unnest([node.fullkey, regexp_replace(node.fullkey, '\[\d+\]', '[]', 'g')]) AS place
    FROM all_hits, json_tree(hit) node
),
malformed AS (
    SELECT response_id, hit_pos
    FROM nodes JOIN allowed ON nodes.api_format = allowed.api_format AND path = replace(place, '"', '')
    WHERE NOT list_contains(types, type)
)
SELECT * FROM all_hits ANTI JOIN malformed USING (response_id, hit_pos)
