WITH parsed AS (
    SELECT DISTINCT primary_class,
        regexp_extract(primary_class, 'Div (\p{Nd}+) - (.+)', ['code', 'rest']) AS found
    FROM projects
)
SELECT primary_class,
    if(found.code <> '', 'D' || found.code || ': ' || left(found.rest, 28), left(primary_class, 32))
        AS short_label
FROM parsed
