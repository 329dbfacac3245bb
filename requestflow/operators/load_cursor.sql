-- uses: page_records
SELECT coalesce(
    (SELECT CAST(max_created AS DATE)
     FROM (
         SELECT p.batch_start, p.batch_end, min(p.fetched_at) AS first_fetched_at,
                sum(json_array_length(p.body)) AS records,
                (SELECT max(r.created_date) FROM page_records r
                 JOIN request_pages q ON q.page_id = r.page_id
                 WHERE q.batch_start = p.batch_start AND q.batch_end = p.batch_end) AS max_created
         FROM request_pages p
         GROUP BY p.batch_start, p.batch_end
     )
     WHERE records > 0
     ORDER BY first_fetched_at DESC
     LIMIT 1),
    (SELECT last_created_date FROM load_checkpoints ORDER BY saved_at DESC LIMIT 1)
) AS last_created_date
