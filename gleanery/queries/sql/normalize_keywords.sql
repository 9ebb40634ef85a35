-- uses: staged
WITH spaced AS (
    SELECT record_id,
        regexp_replace(coalesce(keywords_raw, ''), '[\t-\r\x1c-\x20\x85\p{Z}]+', ' ', 'g') AS raw
    FROM staged
)
SELECT record_id,
    [
        replace(lower(trim(piece, ' ')), ' ', '-')
        FOR piece IN regexp_split_to_array(raw, '[,;|]') IF trim(piece, ' ') <> ''
    ] AS keywords
FROM spaced
