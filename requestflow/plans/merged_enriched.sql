-- uses: incremental_load
SELECT unique_key, created_date, CAST(closed_date AS TIMESTAMP) AS closed_date, complaint_type, borough,
       community_board,
       date_diff('minute', created_date, CAST(closed_date AS TIMESTAMP)) AS response_time,
       CASE WHEN closed_date IS NULL THEN false ELSE CAST(closed_date AS TIMESTAMP) >= created_date END
           AS is_response_time_valid,
       dayname(created_date) AS day_of_week,
       CASE WHEN hour(created_date) BETWEEN 5 AND 11 THEN 'Morning'
            WHEN hour(created_date) BETWEEN 12 AND 16 THEN 'Afternoon'
            WHEN hour(created_date) BETWEEN 17 AND 20 THEN 'Evening'
            ELSE 'Night' END AS time_of_day
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY unique_key
        ORDER BY created_date DESC NULLS LAST,
                 try_cast(resolution_action_updated_date AS TIMESTAMP) DESC NULLS LAST,
                 try_cast(closed_date AS TIMESTAMP) DESC NULLS LAST,
                 agency DESC NULLS LAST, agency_name DESC NULLS LAST, complaint_type DESC NULLS LAST,
                 descriptor DESC NULLS LAST, location_type DESC NULLS LAST, incident_zip DESC NULLS LAST,
                 incident_address DESC NULLS LAST, street_name DESC NULLS LAST, borough DESC NULLS LAST,
                 status DESC NULLS LAST, community_board DESC NULLS LAST,
                 open_data_channel_type DESC NULLS LAST, latitude DESC NULLS LAST,
                 longitude DESC NULLS LAST, created_year DESC NULLS LAST, created_month DESC NULLS LAST
    ) AS copy_rank
    FROM incremental_load
)
WHERE copy_rank = 1
