-- uses: staged
WITH listed AS (
    SELECT record_id, generate_subscripts(creators, 1) - 1 AS place, unnest(creators) AS person
    FROM staged
)
SELECT record_id, place::INT AS person_pos, if(person IS NULL, 'Unknown', person.name) AS name,
    coalesce(person.role, 'AUTHOR') AS role
FROM listed
