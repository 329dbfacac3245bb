-- uses: staged_requests
SELECT unique_key, created_date, closed_date FROM staged_requests WHERE closed_date < created_date
