-- uses: counted_projects
WITH sheet AS (
    SELECT repository_id, type AS project_type, title AS project_title, primary_class,
        coalesce(secondary_class, '') AS secondary_class, n_files AS no_project_files
    FROM counted_projects
)
SELECT row_number() OVER (ORDER BY sheet) AS line_no, * FROM sheet
