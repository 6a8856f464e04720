-- The five largest home cities of each state.
SELECT
    users_address_country AS country,
    users_address_state AS state,
    row_number() OVER (
        PARTITION BY country, state ORDER BY count(*) DESC, users_address_city NULLS FIRST)::INTEGER AS position,
    users_address_city AS city,
    count(*) AS total,
    count(*) FILTER (users_gender = 'male') AS male,
    count(*) FILTER (users_gender = 'female') AS female,
    count(*) FILTER (users_gender = 'other') AS other
FROM stored_users
GROUP BY country, state, city
QUALIFY position <= 5
