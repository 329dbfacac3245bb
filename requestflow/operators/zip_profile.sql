-- uses: staged_requests
SELECT borough, zip_form, count(*) AS requests, count(DISTINCT incident_zip) AS distinct_zips
FROM (
    SELECT borough, incident_zip,
           CASE WHEN incident_zip IS NULL THEN 'missing'
                WHEN regexp_full_match(incident_zip, 'N/A') THEN 'not_available'
                WHEN regexp_full_match(incident_zip, '0{5}(-0{4})?') THEN 'zeros'
                WHEN regexp_full_match(incident_zip, '[0-9]{5}') THEN 'five_digit'
                WHEN regexp_full_match(incident_zip, '[0-9]{5}-[0-9]{4}') THEN 'zip_plus_four'
                ELSE 'other' END AS zip_form
    FROM staged_requests
)
GROUP BY borough, zip_form
