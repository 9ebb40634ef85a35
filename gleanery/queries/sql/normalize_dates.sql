-- uses: union_records
SELECT response_id, hit_pos, upload_date,
    CASE WHEN regexp_full_match(upload_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND upload_date >= '0001'
        THEN try_cast(upload_date AS DATE) END AS upload_day,
    date_trunc('second', fetched_at) AS download_date
FROM union_records
