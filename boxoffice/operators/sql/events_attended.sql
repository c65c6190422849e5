SELECT u.id AS user_id,
       (SELECT COUNT(DISTINCT t.event_id) FROM tickets t WHERE t.user_id = u.id AND t.status = 'used') AS events_attended
FROM app_users u
