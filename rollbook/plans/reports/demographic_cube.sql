-- Rows for every subset of the four report dimensions.
WITH labelled AS (
    SELECT
        users_gender,
        users_address_city,
        CASE
            WHEN users_age BETWEEN 0 AND 10 THEN '00-10'
            WHEN users_age BETWEEN 11 AND 90 THEN printf('%d1-%d0', (users_age - 1) // 10, (users_age + 9) // 10)
            ELSE '91+'
        END AS age_range,
        coalesce(list_filter(
            ['Windows NT', 'Windows', 'Macintosh', 'Linux', 'Android', 'iPhone', 'iPad'],
            lambda term: contains(
                translate(users_useragent, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                lower(term)))[1], 'Other') AS os
    FROM stored_users
)
SELECT
    grouping(age_range, users_gender, users_address_city, os)::INTEGER AS rolled_up,
    age_range,
    users_gender AS gender,
    users_address_city AS city,
    os,
    count(*) AS total
FROM labelled
GROUP BY CUBE (age_range, users_gender, users_address_city, os)
