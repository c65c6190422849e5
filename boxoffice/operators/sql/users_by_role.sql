SELECT role, COUNT(*) AS count FROM app_users GROUP BY role
