-- uses: attempts
SELECT source, date_trunc('hour', fetched_at) AS hour_start, count(*) AS n_replies,
    count(*) FILTER (outcome = 'ok') AS n_ok,
    count(*) FILTER (outcome = 'no_reply') AS n_no_reply,
    count(*) FILTER (outcome = 'rate_limited') AS n_rate_limited,
    count(*) FILTER (outcome = 'challenge') AS n_challenge,
    count(*) FILTER (outcome = 'http_error') AS n_http_error,
    count(*) FILTER (outcome = 'bad_json') AS n_bad_json
FROM attempts
GROUP BY ALL
