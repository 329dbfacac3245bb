-- uses: enriched_requests
WITH rows AS (
    SELECT complaint_type, community_board, CAST(created_date AS DATE) AS day
    FROM enriched_requests
    WHERE complaint_type IS NOT NULL AND community_board NOT LIKE '%Unspecified%'
      AND community_board NOT IN ('26 BRONX', '27 BRONX', '28 BRONX', '55 BROOKLYN', '56 BROOKLYN',
                                  '64 MANHATTAN', '80 QUEENS', '81 QUEENS', '82 QUEENS', '83 QUEENS',
                                  '84 QUEENS', '95 STATEN ISLAND')
),
days AS (SELECT complaint_type, community_board, day, count(*) AS n FROM rows GROUP BY ALL),
city AS (SELECT complaint_type, day, sum(n) AS n FROM days GROUP BY ALL),
own AS (SELECT complaint_type, community_board, sum(n) AS n FROM days GROUP BY ALL),
types AS (SELECT complaint_type, sum(n) AS n FROM days GROUP BY ALL),
spans AS (
    SELECT a.complaint_type, a.community_board, a.day AS first_day, b.day AS last_day,
           (SELECT sum(d.n) FROM days d WHERE d.complaint_type = a.complaint_type
            AND d.community_board = a.community_board AND d.day BETWEEN a.day AND b.day) AS requests,
           (SELECT sum(c.n) FROM city c WHERE c.complaint_type = a.complaint_type
            AND c.day BETWEEN a.day AND b.day) AS city_requests
    FROM days a JOIN days b ON a.complaint_type = b.complaint_type AND a.community_board = b.community_board
                           AND b.day BETWEEN a.day AND a.day + 13
),
scored AS (
    SELECT s.*, CAST(o.n * city_requests AS DOUBLE) / t.n AS expected, t.n AS total
    FROM spans s JOIN own o USING (complaint_type, community_board) JOIN types t USING (complaint_type)
)
SELECT complaint_type, community_board, first_day, last_day, CAST(requests AS BIGINT) AS requests, expected,
       requests * ln(requests / expected)
       + CASE WHEN total > requests THEN (total - requests) * ln((total - requests) / (total - expected)) ELSE 0 END AS score
FROM scored
WHERE requests > expected
QUALIFY row_number() OVER (PARTITION BY complaint_type, community_board
                           ORDER BY round(score, 9) DESC, last_day - first_day, first_day) = 1
