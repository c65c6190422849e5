WITH rv AS (
  SELECT event_id, ROUND(SUM(rating)::DECIMAL(38, 10) / COUNT(*), 4)::DECIMAL(14, 4) AS avg_rating,
         COUNT(*) AS n,
         COUNT(*) FILTER (WHERE rating = 1) AS s1, COUNT(*) FILTER (WHERE rating = 2) AS s2,
         COUNT(*) FILTER (WHERE rating = 3) AS s3, COUNT(*) FILTER (WHERE rating = 4) AS s4,
         COUNT(*) FILTER (WHERE rating = 5) AS s5
  FROM reviews WHERE is_approved GROUP BY event_id
)
SELECT e.id AS event_id, rv.avg_rating, COALESCE(rv.n, 0) AS total_reviews,
       rv.s1 AS stars_1, rv.s2 AS stars_2, rv.s3 AS stars_3, rv.s4 AS stars_4, rv.s5 AS stars_5
FROM app_events e LEFT JOIN rv ON rv.event_id = e.id
