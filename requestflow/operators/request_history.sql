-- uses: latest_per_key, page_records
WITH versions AS (
    SELECT unique_key, status, closed_date, resolution_action_updated_date AS updated,
           CAST(NULL AS TIMESTAMPTZ) AS fetched_at, 0 AS place
    FROM latest_per_key WHERE unique_key IS NOT NULL
    UNION ALL
    SELECT unique_key, status, closed_date, resolution_action_updated_date, fetched_at,
           row_number() OVER (PARTITION BY unique_key ORDER BY fetched_at, page_offset, position, page_id)
    FROM page_records WHERE unique_key IS NOT NULL
), compared AS (
    SELECT *, row(status, closed_date, updated) AS state,
           lag(row(status, closed_date, updated)) OVER w AS before, row_number() OVER w AS n
    FROM versions WINDOW w AS (PARTITION BY unique_key ORDER BY place)
), entries AS (
    SELECT *, row_number() OVER (PARTITION BY unique_key ORDER BY place) AS version
    FROM compared WHERE n = 1 OR state IS DISTINCT FROM before
)
SELECT unique_key, version, status, closed_date, updated AS resolution_action_updated_date, fetched_at AS seen_from,
       lead(fetched_at) OVER w AS seen_to, lead(version) OVER w IS NULL AS is_current
FROM entries WINDOW w AS (PARTITION BY unique_key ORDER BY version)
