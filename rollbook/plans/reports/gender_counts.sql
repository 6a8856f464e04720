-- Rows per expected gender, zeros included.
SELECT expected AS users_gender, count(id) AS Total
FROM unnest(['male', 'female', 'other']) AS genders(expected)
LEFT JOIN stored_users ON users_gender = expected
GROUP BY expected
