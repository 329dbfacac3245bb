SELECT latest, age_hours,
       CASE WHEN age_hours IS NULL THEN 'error' WHEN age_hours <= 30 THEN 'pass'
            WHEN age_hours <= 48 THEN 'warn' ELSE 'error' END AS status
FROM (
    SELECT max(run_at) AS latest,
           date_diff('microsecond', max(run_at), TIMESTAMPTZ '2026-06-10 00:00:00+00') / 3600000000.0 AS age_hours
    FROM ingest_audit
    WHERE status != 'failed'
)
