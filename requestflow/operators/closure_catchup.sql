-- uses: page_records, latest_per_key
SELECT i.unique_key, s.status AS stored_status, i.status, i.created_date,
       CAST(i.closed_date AS TIMESTAMP) AS closed_date
FROM (
    SELECT *, row_number() OVER (PARTITION BY unique_key
                                 ORDER BY fetched_at DESC, page_offset DESC, position DESC, page_id DESC) AS rn
    FROM page_records
    WHERE unique_key IS NOT NULL
) i
JOIN latest_per_key s ON s.unique_key = i.unique_key
WHERE i.rn = 1 AND s.closed_date IS NULL AND i.closed_date IS NOT NULL
