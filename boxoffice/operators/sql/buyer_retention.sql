WITH b AS (
  SELECT user_id, date_trunc('month', created_at AT TIME ZONE 'UTC') AS m, total_amount
  FROM bookings WHERE status IN ('confirmed', 'completed') AND created_at IS NOT NULL
), f AS (SELECT user_id, MIN(m) AS c FROM b GROUP BY 1),
s AS (SELECT c, COUNT(*) AS n FROM f GROUP BY 1)
SELECT strftime(f.c, '%Y-%m') AS cohort, CAST(date_diff('month', f.c, b.m) AS INTEGER) AS months_later, ANY_VALUE(s.n) AS cohort_size,
       COUNT(DISTINCT b.user_id) AS buyers, CAST(SUM(b.total_amount) AS DECIMAL(20, 2)) AS revenue,
       CAST(((2000 * COUNT(DISTINCT b.user_id) + ANY_VALUE(s.n)) // (2 * ANY_VALUE(s.n))) / 10 AS DECIMAL(5, 1)) AS retention
FROM b JOIN f USING (user_id) JOIN s USING (c) GROUP BY f.c, b.m
