SELECT response_id, source, status,
    regexp_matches(
        lower(coalesce(body, '')),
        'are you a robot|not a robot|making sure you''re not a bot|captcha|altcha'
    ) AS has_marker
FROM api_responses
