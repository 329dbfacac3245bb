-- uses: borough_overall
SELECT * FROM borough_overall ORDER BY median_response_time ASC NULLS LAST, borough ASC
