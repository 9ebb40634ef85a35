-- Going through VARIANT keeps the last value of a repeated key.
SELECT *,
    CASE WHEN status = 200 AND regexp_matches(body, '^[ \t\r\n]*[\[{]')
        THEN try_cast(body AS JSON)::VARIANT::JSON END AS document
FROM api_responses
