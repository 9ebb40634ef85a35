-- uses: dataverse_file_lists, github_file_lists
FROM dataverse_file_lists UNION ALL FROM github_file_lists
