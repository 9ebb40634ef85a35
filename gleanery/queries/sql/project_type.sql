-- uses: staged, files_table
WITH counted AS (
    SELECT record_id, count(*) FILTER (class = 'ANALYSIS_DATA') AS n_analysis,
        count(*) FILTER (class = 'PRIMARY_DATA') AS n_primary,
        count(*) FILTER (class = 'ADDITIONAL_DATA') AS n_additional
    FROM staged LEFT JOIN files_table USING (record_id)
    GROUP BY record_id
)
SELECT record_id,
    CASE WHEN n_analysis > 0 THEN 'QDA_PROJECT' WHEN n_primary > 0 THEN 'QD_PROJECT'
        WHEN n_additional > 0 THEN 'OTHER_PROJECT' ELSE 'NOT_A_PROJECT' END AS type,
    n_analysis, n_primary, n_additional
FROM counted
