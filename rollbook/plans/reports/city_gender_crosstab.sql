-- Rows per home city and expected gender, numbered in city order.
SELECT
    users_address_city AS city,
    count(*) FILTER (users_gender = 'male') AS male,
    count(*) FILTER (users_gender = 'female') AS female,
    count(*) FILTER (users_gender = 'other') AS other,
    row_number() OVER (ORDER BY city NULLS FIRST) AS position
FROM stored_users
GROUP BY city
