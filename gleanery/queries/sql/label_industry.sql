-- uses: classify_industry, listed_labels
SELECT record_id, primary_code, secondary_code,
    coalesce(p.label, 'Div ' || primary_code || ' - Unknown') AS primary_class,
    coalesce(s.label, 'Div ' || secondary_code || ' - Unknown') AS secondary_class
FROM classify_industry
LEFT JOIN listed_labels p ON p.division = primary_code
LEFT JOIN listed_labels s ON s.division = secondary_code
