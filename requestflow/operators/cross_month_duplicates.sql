SELECT unique_key, count(DISTINCT (created_year, created_month)) AS months, count(*) AS rows,
       min(created_date) AS first_created, max(created_date) AS last_created
FROM service_requests
WHERE unique_key IS NOT NULL
GROUP BY unique_key
HAVING count(DISTINCT (created_year, created_month)) >= 2
