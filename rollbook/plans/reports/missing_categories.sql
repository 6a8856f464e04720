-- The expected genders that a load date has no rows of.
SELECT date_insertion, unnest(['male', 'female', 'other']) AS users_gender FROM stored_users
EXCEPT
SELECT date_insertion, users_gender FROM stored_users
