-- uses: mapped_hits, attach_provenance, all_listings
WITH latest AS (
    FROM all_listings
    QUALIFY row_number() OVER (
        PARTITION BY source, lookup_key ORDER BY fetched_at DESC, response_id DESC
    ) = 1
)
SELECT h.response_id, hit_pos, p.source, latest.response_id AS listing_id,
    coalesce(h.files, latest.files, []) AS files
FROM mapped_hits h
JOIN attach_provenance p USING (response_id)
LEFT JOIN latest ON latest.source = p.source AND latest.lookup_key = h.lookup_key
