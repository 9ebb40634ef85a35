-- uses: mapped_hits, attach_provenance, all_listings
SELECT h.response_id, hit_pos, p.source, h.lookup_key, l.response_id AS listing_id,
    l.fetched_at AS listed_at, len(l.files) AS n_files
FROM mapped_hits h
JOIN attach_provenance p USING (response_id)
LEFT JOIN all_listings l ON l.source = p.source AND l.lookup_key = h.lookup_key
    AND l.fetched_at BETWEEN p.fetched_at AND p.fetched_at + INTERVAL 10 MINUTE
WHERE api_format <> 'zenodo'
QUALIFY row_number() OVER (
    PARTITION BY h.response_id, hit_pos ORDER BY l.fetched_at, l.response_id
) = 1
