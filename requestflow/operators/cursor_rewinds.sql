SELECT saved_at, last_created_date, previous_date
FROM (
    SELECT saved_at, last_created_date,
           lag(last_created_date) OVER (ORDER BY saved_at) AS previous_date
    FROM load_checkpoints
)
WHERE last_created_date < previous_date
