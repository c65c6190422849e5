WITH n AS (SELECT DISTINCT * FROM notifications),
r AS (
  SELECT user_id, id, title, is_read,
         CAST(floor((epoch_us(TIMESTAMPTZ '2026-10-01 00:00:00+00') - epoch_us(created_at)) / 1000000) AS BIGINT) AS s,
         ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY created_at DESC, id DESC) AS pos
  FROM n
)
SELECT user_id, id, CAST(pos AS INTEGER) AS pos, title, is_read,
       CASE WHEN s > 31536000 THEN CAST(s // 31536000 AS VARCHAR) || ' years ago'
            WHEN s > 2592000 THEN CAST(s // 2592000 AS VARCHAR) || ' months ago'
            WHEN s > 86400 THEN CAST(s // 86400 AS VARCHAR) || ' days ago'
            WHEN s > 3600 THEN CAST(s // 3600 AS VARCHAR) || ' hours ago'
            WHEN s > 60 THEN CAST(s // 60 AS VARCHAR) || ' minutes ago'
            ELSE CAST(s AS VARCHAR) || ' seconds ago' END AS age
FROM r WHERE pos BETWEEN 1 AND 20
