-- uses: staged_requests
SELECT unique_key, count(*) AS rows
FROM staged_requests
WHERE unique_key IS NOT NULL
GROUP BY unique_key
HAVING count(*) > 1
