-- The unexpected gender values, and the gender each resembles.
SELECT users_gender, count(*) AS total, resembles
FROM stored_users
LEFT JOIN unnest(['male', 'female', 'other']) AS genders(resembles)
    ON resembles = translate(trim(users_gender, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
WHERE users_gender IS NULL OR users_gender NOT IN ('male', 'female', 'other')
GROUP BY ALL
