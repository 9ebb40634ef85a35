-- uses: completed, resolve_license, project_type from completed
WITH audited AS (
    SELECT *
    FROM completed JOIN resolve_license USING (response_id, hit_pos) JOIN project_type USING (record_id)
)
SELECT source, count(record_id) AS n_records,
    count(*) FILTER (license_imputed) AS n_license_imputed,
    count(*) FILTER (files_imputed) AS n_files_imputed,
    count(*) FILTER (audited.api_format <> 'zenodo' AND listing_id IS NULL) AS n_no_listing,
    count(*) FILTER (files_imputed AND type IN ('QDA_PROJECT', 'QD_PROJECT')) AS n_type_guessed
FROM harvest_sources LEFT JOIN audited USING (source)
GROUP BY source
