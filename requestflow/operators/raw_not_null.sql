SELECT 'unique_key' AS "column", unique_key, created_date, created_year, created_month
FROM service_requests WHERE unique_key IS NULL
UNION ALL
SELECT 'created_date', unique_key, created_date, created_year, created_month
FROM service_requests WHERE created_date IS NULL
