-- One row per stretch of a user's loads with the same tracked values.
WITH daily AS (
    SELECT * FROM stored_users
    WHERE users_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY users_id, date_insertion ORDER BY id DESC) = 1
), marked AS (
    SELECT
        *,
        [users_email, users_address_city, users_company_name, users_company_title, users_role] AS tracked,
        tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY users_id ORDER BY date_insertion) AS starts
    FROM daily
), versioned AS (
    SELECT *, count_if(starts) OVER (PARTITION BY users_id ORDER BY date_insertion)::INTEGER AS version FROM marked
)
SELECT
    users_id,
    version,
    min(date_insertion) AS valid_from,
    max(date_insertion) AS last_seen,
    lead(min(date_insertion)) OVER (PARTITION BY users_id ORDER BY version) AS valid_to,
    users_email, users_address_city, users_company_name, users_company_title, users_role
FROM versioned
GROUP BY users_id, version, users_email, users_address_city, users_company_name, users_company_title, users_role
