-- uses: triage_responses
SELECT r.* EXCLUDE (body), outcome FROM api_responses r JOIN triage_responses USING (response_id)
