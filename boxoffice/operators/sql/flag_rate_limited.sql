WITH log AS (
  SELECT client, requested_at AS ts FROM (SELECT DISTINCT request_id, client, requested_at FROM booking_requests)
  UNION ALL
  SELECT client, scanned_at AS ts FROM (SELECT DISTINCT scan_id, client, scanned_at FROM ticket_scans)
)
SELECT client, to_timestamp(floor(epoch(ts) / 900) * 900) AS window_start, COUNT(*) AS requests,
       GREATEST(COUNT(*) - 200, 0) AS flagged
FROM log GROUP BY 1, 2
