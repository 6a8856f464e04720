-- Delivered records numbered on from the users table.
SELECT
    (SELECT coalesce(max(id), 0) FROM stored_users)
        + row_number() OVER (ORDER BY load_date, fetched_at, record_id) AS id,
    record_id,
    users_id,
    load_date AS date_insertion
FROM user_records
