SELECT status, COUNT(*) AS count FROM app_events GROUP BY status
