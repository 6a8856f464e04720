-- Each user's latest stored row, unless a delivered record is as new or newer.
WITH kept AS (
    SELECT users_id, date_insertion AS as_of, users_email, users_age, users_gender, users_address_city, users_role
    FROM stored_users
    WHERE users_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY users_id ORDER BY date_insertion DESC, id DESC) = 1
), delivered AS (
    SELECT
        users_id,
        load_date AS as_of,
        person.email AS users_email,
        person.age AS users_age,
        person.gender AS users_gender,
        person.address.city AS users_address_city,
        person.role AS users_role
    FROM user_records
    WHERE users_id IS NOT NULL AND person IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY users_id ORDER BY load_date DESC, fetched_at DESC, record_id DESC) = 1
), applied AS (
    SELECT delivered.*, if(kept.users_id IS NULL, 'inserted', 'updated') AS action
    FROM delivered LEFT JOIN kept ON kept.users_id = delivered.users_id
    WHERE kept.users_id IS NULL OR delivered.as_of >= kept.as_of
)
SELECT users_id, as_of, action, users_email, users_age, users_gender, users_address_city, users_role
FROM (SELECT * FROM applied UNION ALL SELECT *, 'kept' FROM kept ANTI JOIN applied USING (users_id))
