-- The first of each set of rows that differ only in id and password hash.
SELECT id, users_id, date_insertion, copies
FROM (SELECT * EXCLUDE (id, users_password), min(id) AS id, count(*) AS copies FROM stored_users GROUP BY ALL)
