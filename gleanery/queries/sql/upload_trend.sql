-- uses: datasets
WITH dated AS (
    SELECT id, source, type, try_cast(left(upload_date, 4) AS INT) AS upload_year
    FROM datasets
    WHERE regexp_matches(upload_date, '^[0-9]{4}')
),
calendar AS (
    SELECT source, unnest(generate_series(min(upload_year), max(upload_year)))::INT AS upload_year
    FROM dated
    GROUP BY source
)
SELECT source, upload_year, count(id) AS n_datasets, count(*) FILTER (type = 'QDA_PROJECT') AS n_qda,
    (sum(count(id)) OVER (PARTITION BY source ORDER BY upload_year))::BIGINT AS running_total
FROM calendar LEFT JOIN dated USING (source, upload_year)
GROUP BY source, upload_year
