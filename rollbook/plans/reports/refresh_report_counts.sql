-- Stored rows plus distinct delivered records, per combination of the report dimensions.
WITH counted AS (
    SELECT NULL AS record_id, users_age, users_gender, users_address_city, users_useragent FROM stored_users
    UNION ALL
    SELECT DISTINCT record_id, person.age, person.gender, person.address.city, person.userAgent
    FROM user_records WHERE person IS NOT NULL
), labelled AS (
    SELECT
        record_id,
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
    FROM counted
)
SELECT age_range, users_gender AS gender, users_address_city AS city, os, count(*) AS total, count(record_id) AS added
FROM labelled
GROUP BY ALL
