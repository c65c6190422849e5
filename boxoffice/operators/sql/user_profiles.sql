SELECT id, full_name, email, role, phone, avatar_url, bio, organization_name, is_verified, created_at,
       upper(substring(full_name, 1, 2)) AS initials,
       CAST(year(created_at AT TIME ZONE 'UTC') AS INTEGER) AS joined_year
FROM app_users
