-- uses: staged
WITH named AS (
    SELECT record_id, [name FOR name IN coalesce(files, []) IF name IS NOT NULL] AS names,
        [
            'data.' || hint FOR hint IN ['qdpx', 'pdf', 'docx', 'txt', 'csv']
            IF contains(lower(title), hint) OR contains(lower(description), hint)
        ] AS guesses,
        CASE WHEN api_format = 'github' THEN coalesce(guesses[1], 'README.md')
            WHEN api_format = 'zenodo' AND doi <> '' THEN string_split(doi, '/')[-1] || '.zip'
            ELSE 'dataset.zip' END AS placeholder
    FROM staged LEFT JOIN harvest_sources USING (source)
)
SELECT record_id, if(len(names) = 0, [placeholder], names) AS files, len(names) = 0 AS files_imputed
FROM named
