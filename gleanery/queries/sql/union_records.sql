-- uses: mapped_hits, resolve_license, attach_provenance
SELECT response_id, hit_pos, source, repository_id, repository_url, query_string, fetched_at,
    title, description, project_url, doi, upload_date, language, license, keywords_raw, creators
FROM mapped_hits
JOIN resolve_license USING (response_id, hit_pos)
JOIN attach_provenance USING (response_id)
