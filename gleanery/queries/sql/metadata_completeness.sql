-- uses: counted_projects
WITH lacks AS (
    SELECT source, p.title IN ('', 'Untitled') AS title, p.description = '' AS description,
        p.doi = '' AS doi, url IS NULL AS project_url, coalesce(p.upload_date, '') = '' AS upload_date,
        coalesce(p.language, '') IN ('', 'unknown') AS language,
        id NOT IN (SELECT project_id FROM project_licenses l WHERE l.license NOT IN ('', 'unknown'))
            AS license,
        n_keywords = 0 AS keywords,
        id NOT IN (SELECT project_id FROM person_roles WHERE name NOT IN ('', 'Unknown')) AS people
    FROM counted_projects p
)
SELECT source, field, count(*) AS n_projects, count(*) FILTER (missing) AS n_missing,
    n_missing / n_projects AS missing_share
FROM (UNPIVOT lacks ON COLUMNS(* EXCLUDE (source)) INTO NAME field VALUE missing)
GROUP BY source, field
