-- uses: enriched_requests
SELECT community_board,
       count(DISTINCT unique_key) AS total_requests,
       CAST(sum(response_time) FILTER (WHERE is_response_time_valid) AS BIGINT) AS total_response_time,
       avg(response_time) FILTER (WHERE is_response_time_valid) AS avg_response_time,
       CAST(median(response_time) FILTER (WHERE is_response_time_valid) AS DOUBLE) AS median_response_time
FROM enriched_requests
WHERE community_board NOT LIKE '%Unspecified%'
  AND community_board NOT IN ('26 BRONX', '27 BRONX', '28 BRONX', '55 BROOKLYN', '56 BROOKLYN',
                              '64 MANHATTAN', '80 QUEENS', '81 QUEENS', '82 QUEENS', '83 QUEENS',
                              '84 QUEENS', '95 STATEN ISLAND')
GROUP BY community_board
