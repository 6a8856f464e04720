-- What an undisturbed daily run of each date adds.
WITH latest AS (
    SELECT * FROM api_responses
    QUALIFY row_number() OVER (PARTITION BY load_date, source_url ORDER BY fetched_at DESC, response_id DESC) = 1
), documents AS (
    SELECT *, CASE WHEN json_type(doc, '$.users') = 'ARRAY' THEN json_extract(doc, '$.users[*]') END AS elements
    FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS doc FROM latest)
), records AS (
    SELECT *, list_filter(
        ['id', 'age', 'height', 'weight', 'hair', 'address', 'address.coordinates', 'bank', 'company',
         'company.address', 'company.address.coordinates', 'crypto'],
        lambda path: NOT json_exists(element, '$.' || path)) AS missing
    FROM (
        SELECT response_id, feed_id, load_date, unnest(elements) AS element, unnest(range(len(elements))) AS pos
        FROM documents
    )
), runs AS (
    SELECT
        load_date,
        landed,
        coalesce(loadable, 0) AS users_added,
        sum(users_added) OVER (ORDER BY load_date)::BIGINT AS added_so_far
    FROM (SELECT load_date, count(*) AS landed FROM latest GROUP BY ALL)
    LEFT JOIN (SELECT load_date, count(*) AS loadable FROM records WHERE len(missing) = 0 GROUP BY ALL)
        USING (load_date)
)
SELECT
    load_date,
    landed,
    users_added,
    if(users_added > 0, top_id + added_so_far - users_added + 1, NULL) AS first_id,
    if(users_added > 0, top_id + added_so_far, NULL) AS last_id,
    earlier_rows + added_so_far AS registers,
    1::BIGINT AS reports_archived
FROM runs, (SELECT coalesce(max(id), 0) AS top_id, count(*) AS earlier_rows FROM stored_users)
