-- uses: enriched_requests
WITH valid AS (
    SELECT complaint_type, response_time, borough, community_board,
           median(response_time) OVER (PARTITION BY complaint_type) AS typical
    FROM enriched_requests WHERE is_response_time_valid
), areas AS (
    SELECT 'borough' AS level, borough AS area, response_time, typical FROM valid WHERE borough != 'Unspecified'
    UNION ALL
    SELECT 'community_board', community_board, response_time, typical FROM valid
    WHERE community_board NOT LIKE '%Unspecified%'
      AND community_board NOT IN ('26 BRONX', '27 BRONX', '28 BRONX', '55 BROOKLYN', '56 BROOKLYN', '64 MANHATTAN',
                                  '80 QUEENS', '81 QUEENS', '82 QUEENS', '83 QUEENS', '84 QUEENS', '95 STATEN ISLAND')
)
SELECT level, area, count(*) AS valid_requests,
       CAST(median(response_time) AS DOUBLE) AS median_response_time,
       avg(CASE WHEN response_time > typical THEN 1.0 WHEN response_time = typical THEN 0.5 ELSE 0.0 END) AS slow_share
FROM areas
GROUP BY level, area
