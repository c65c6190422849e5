SELECT u.id AS organizer_id, (SELECT COUNT(*) FROM app_events e WHERE e.organizer_id = u.id) AS total_events
FROM app_users u WHERE u.role IN ('organizer', 'admin')
