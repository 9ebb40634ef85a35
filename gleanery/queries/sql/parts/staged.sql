SELECT DISTINCT * FROM staged_records
