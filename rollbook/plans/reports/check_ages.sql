-- Rows per reported age band and band implied by the birth date.
WITH parsed AS (
    SELECT *, try_strptime(users_birthdate, '%Y-%m-%d')::DATE AS born FROM stored_users
), aged AS (
    SELECT users_age, CASE
        WHEN regexp_full_match(users_birthdate, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
            AND born BETWEEN DATE '1900-01-01' AND date_insertion
        THEN year(date_insertion) - year(born) - (strftime(date_insertion, '%m%d') < strftime(born, '%m%d'))::INTEGER
    END AS birth_age
    FROM parsed
)
SELECT
    CASE
        WHEN users_age BETWEEN 0 AND 10 THEN '00-10'
        WHEN users_age BETWEEN 11 AND 90 THEN printf('%d1-%d0', (users_age - 1) // 10, (users_age + 9) // 10)
        ELSE '91+'
    END AS age_range,
    CASE
        WHEN birth_age BETWEEN 0 AND 10 THEN '00-10'
        WHEN birth_age BETWEEN 11 AND 90 THEN printf('%d1-%d0', (birth_age - 1) // 10, (birth_age + 9) // 10)
        WHEN birth_age > 90 THEN '91+'
    END AS birth_range,
    count(*) AS total,
    count(*) FILTER (users_age = birth_age) AS same_age
FROM aged
GROUP BY ALL
