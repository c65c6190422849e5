SELECT category, COUNT(*) AS count FROM app_events GROUP BY category
