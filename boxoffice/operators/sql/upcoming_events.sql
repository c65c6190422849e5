SELECT u.id AS user_id,
       (SELECT COUNT(DISTINCT t.event_id) FROM tickets t JOIN app_events e ON e.id = t.event_id
        WHERE t.user_id = u.id AND t.status = 'active'
          AND e.start_datetime > TIMESTAMPTZ '2026-10-01 00:00:00+00') AS upcoming_events
FROM app_users u
