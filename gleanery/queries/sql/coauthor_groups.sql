-- uses: members
WITH RECURSIVE spokes AS (SELECT name, min(name) OVER (PARTITION BY project_id) AS hub FROM members),
links (name, neighbour) AS (SELECT name, hub FROM spokes UNION SELECT hub, name FROM spokes),
reached (name, origin) AS (
    SELECT name, name FROM links GROUP BY name HAVING name <= min(neighbour)
    UNION
    SELECT neighbour, origin FROM reached JOIN links USING (name) WHERE origin < neighbour
),
grouped AS (SELECT name, min(origin) AS group_name FROM reached GROUP BY name),
sizes AS (
    SELECT group_name, count(DISTINCT name) AS group_size, count(DISTINCT project_id) AS group_projects
    FROM grouped JOIN members USING (name)
    GROUP BY group_name
)
SELECT name, group_name, group_size, group_projects FROM grouped JOIN sizes USING (group_name)
