-- Each date before and after the loadable records replace its rows.
WITH documents AS (
    SELECT *, CASE WHEN json_type(doc, '$.users') = 'ARRAY' THEN json_extract(doc, '$.users[*]') END AS elements
    FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS doc FROM api_responses)
), records AS (
    SELECT *, list_filter(
        ['id', 'age', 'height', 'weight', 'hair', 'address', 'address.coordinates', 'bank', 'company',
         'company.address', 'company.address.coordinates', 'crypto'],
        lambda path: NOT json_exists(element, '$.' || path)) AS missing
    FROM (
        SELECT response_id, feed_id, load_date, unnest(elements) AS element, unnest(range(len(elements))) AS pos
        FROM documents
    )
), incoming AS (
    SELECT
        load_date AS date_insertion,
        count(*) AS total,
        (SELECT coalesce(max(id), 0) FROM stored_users) + sum(count(*)) OVER (ORDER BY load_date)::BIGINT AS last_id
    FROM records WHERE len(missing) = 0 GROUP BY load_date
), earlier AS (
    SELECT date_insertion, count(*) AS total, min(id) AS first_id, max(id) AS last_id FROM stored_users GROUP BY ALL
)
SELECT
    date_insertion,
    coalesce(earlier.total, 0) AS rows_before,
    coalesce(incoming.total, earlier.total) AS rows_after,
    incoming.total IS NOT NULL AS reloaded,
    coalesce(incoming.last_id - incoming.total + 1, earlier.first_id) AS first_id,
    coalesce(incoming.last_id, earlier.last_id) AS last_id
FROM earlier FULL JOIN incoming USING (date_insertion)
