-- Rows per age band and gender value, numbered in that order.
SELECT
    CASE
        WHEN users_age BETWEEN 0 AND 10 THEN '00-10'
        WHEN users_age BETWEEN 11 AND 90 THEN printf('%d1-%d0', (users_age - 1) // 10, (users_age + 9) // 10)
        ELSE '91+'
    END AS AgeRange,
    users_gender,
    count(*) AS Total,
    row_number() OVER (ORDER BY AgeRange, users_gender NULLS FIRST) AS position
FROM stored_users
GROUP BY AgeRange, users_gender
