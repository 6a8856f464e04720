-- Where the reports count each row.
SELECT
    id,
    CASE
        WHEN users_age BETWEEN 0 AND 10 THEN '00-10'
        WHEN users_age BETWEEN 11 AND 90 THEN printf('%d1-%d0', (users_age - 1) // 10, (users_age + 9) // 10)
        ELSE '91+'
    END AS age_range,
    coalesce(list_filter(
        ['Windows NT', 'Windows', 'Macintosh', 'Linux', 'Android', 'iPhone', 'iPad'],
        lambda term: contains(
            translate(users_useragent, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            lower(term)))[1], 'Other') AS os,
    coalesce(users_gender IN ('male', 'female', 'other'), false) AS gender_counted
FROM stored_users
