-- The rows of the users table.
SELECT count(*) AS registers FROM stored_users
