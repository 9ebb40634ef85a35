-- uses: zenodo_records, dataverse_records, github_records
FROM zenodo_records UNION ALL BY NAME FROM dataverse_records UNION ALL BY NAME FROM github_records
