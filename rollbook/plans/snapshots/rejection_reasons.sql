-- Rejected documents and records per feed, date and reason.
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
), rejects AS (
    SELECT feed_id, load_date, response_id, CASE
        WHEN doc IS NULL THEN 'malformed'
        WHEN NOT json_exists(doc, '$.users') THEN 'missing_array'
        WHEN elements IS NULL THEN 'not_array'
        WHEN len(elements) = 0 THEN 'empty_array'
        ELSE 'ok'
    END AS reason, NULL AS missing
    FROM documents
    UNION ALL
    SELECT feed_id, load_date, response_id, 'missing_fields', array_to_string(missing, ',')
    FROM records WHERE len(missing) > 0
)
SELECT feed_id, load_date, reason, missing, count(*) AS rejected, min(response_id) AS example_response_id
FROM rejects
WHERE reason <> 'ok'
GROUP BY ALL
