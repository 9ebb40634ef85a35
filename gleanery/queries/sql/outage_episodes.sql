-- uses: attempts
WITH islands AS (
    SELECT *, row_number() OVER in_time AS place, lead(fetched_at) OVER in_time AS next_at,
        place - row_number() OVER (
            PARTITION BY source, outcome = 'ok' ORDER BY fetched_at, response_id
        ) AS island
    FROM attempts
    WINDOW in_time AS (PARTITION BY source ORDER BY fetched_at, response_id)
)
SELECT first(response_id ORDER BY place) AS first_response_id, source,
    min(fetched_at) AS started_at, max(fetched_at) AS ended_at, count(*) AS n_failed,
    count(*) FILTER (outcome = 'rate_limited') AS n_rate_limited,
    count(*) FILTER (outcome = 'challenge') AS n_challenge,
    last(next_at ORDER BY place) AS recovered_at
FROM islands
WHERE outcome <> 'ok'
GROUP BY source, island
HAVING count(*) >= 3
