-- uses: completed, stored_records from completed
SELECT s.*, response_id, hit_pos, source, api_format
FROM stored_records s JOIN completed USING (record_id) JOIN harvest_sources USING (source)
