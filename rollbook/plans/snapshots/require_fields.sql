-- The records that lack a required path.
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
)
SELECT response_id, pos::INTEGER AS pos, load_date, missing FROM records WHERE len(missing) > 0
