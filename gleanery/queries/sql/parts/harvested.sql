-- uses: union_records, attach_file_lists
-- Sound hits in the shape of staged records, before any placeholder is added.
SELECT row_number() OVER (ORDER BY response_id, hit_pos) AS record_id,
    r.* REPLACE ([{name: name, role: 'AUTHOR'} FOR name IN creators] AS creators), files, listing_id
FROM union_records r JOIN attach_file_lists USING (response_id, hit_pos)
