-- uses: parsed_replies, flag_challenge_pages
SELECT response_id, r.source, kind, has_marker,
    CASE WHEN document IS NOT NULL THEN 'ok'
        WHEN r.status IS NULL THEN 'no_reply'
        WHEN r.status = 429 THEN 'rate_limited'
        WHEN has_marker THEN 'challenge'
        WHEN r.status <> 200 THEN 'http_error'
        ELSE 'bad_json' END AS outcome
FROM parsed_replies r JOIN flag_challenge_pages USING (response_id)
