SELECT 'admin' AS dashboard, 1 AS rows_written
UNION ALL SELECT 'organizer', COUNT(*) FROM app_users WHERE role IN ('organizer', 'admin')
UNION ALL SELECT 'attendee', COUNT(*) FROM app_users
