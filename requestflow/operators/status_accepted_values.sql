-- uses: staged_requests
SELECT status, count(*) AS rows
FROM staged_requests
WHERE status IS NOT NULL
  AND status NOT IN ('Open', 'Closed', 'Pending', 'Assigned', 'Canceled')
GROUP BY status
