-- uses: harvested, impute_files from harvested
SELECT h.* EXCLUDE (files), i.files, files_imputed
FROM harvested h JOIN impute_files i USING (record_id)
