-- Rows per load date and expected gender, zeros included.
SELECT date_insertion, expected AS users_gender, count(*) FILTER (stored_users.users_gender = expected) AS total
FROM stored_users, unnest(['male', 'female', 'other']) AS genders(expected)
GROUP BY date_insertion, expected
