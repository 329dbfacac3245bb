-- uses: staged_requests
SELECT borough, count(*) AS rows
FROM staged_requests
WHERE borough IS NOT NULL
  AND borough NOT IN ('BRONX', 'BROOKLYN', 'MANHATTAN', 'QUEENS', 'STATEN ISLAND')
GROUP BY borough
