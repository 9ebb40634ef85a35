-- uses: staged
SELECT record_id,
    [
        lower(regexp_extract(name, '(?:^|/)\.*[^./][^/]*\.([^./]*)\z', 1))
        FOR name IN coalesce(files, []) IF name IS NOT NULL
    ] AS extensions
FROM staged
