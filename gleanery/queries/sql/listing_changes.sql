-- uses: all_listings
WITH compared AS (
    SELECT *,
        lag(files) OVER (PARTITION BY source, lookup_key ORDER BY fetched_at, response_id) AS earlier
    FROM all_listings
    WHERE lookup_key <> ''
),
mentioned AS (SELECT *, unnest(files || earlier) AS file_name FROM compared WHERE earlier IS NOT NULL)
SELECT DISTINCT response_id, file_name, source, lookup_key, fetched_at,
    if(list_contains(files, file_name), 'added', 'removed') AS change
FROM mentioned
WHERE list_contains(files, file_name) <> list_contains(earlier, file_name)
