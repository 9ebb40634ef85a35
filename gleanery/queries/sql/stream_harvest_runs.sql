-- uses: attempts
WITH gaps AS (
    SELECT *, fetched_at - lag(fetched_at) OVER (PARTITION BY source ORDER BY fetched_at) AS gap
    FROM attempts
),
runs AS (
    SELECT *,
        count(*) FILTER (gap > INTERVAL 30 MINUTE) OVER (PARTITION BY source ORDER BY fetched_at) AS run
    FROM gaps
)
SELECT source, min(fetched_at) AS started_at, max(fetched_at) AS ended_at, count(*) AS n_replies,
    count(*) FILTER (kind = 'search') AS n_searches, count(*) FILTER (kind = 'files') AS n_listings,
    count(*) FILTER (outcome <> 'ok') AS n_failed
FROM runs
GROUP BY source, run
