-- What becomes of each document if one incomplete record refuses all of it.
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
), faults AS (
    SELECT response_id, min(pos)::INTEGER AS first_bad_pos FROM records WHERE len(missing) > 0 GROUP BY response_id
)
SELECT
    response_id,
    load_date,
    CASE
        WHEN first_bad_pos IS NOT NULL THEN 'bad_record'
        WHEN len(elements) > 0 THEN 'loaded'
        ELSE 'bad_document'
    END AS status,
    first_bad_pos,
    if(status = 'loaded', len(elements), 0) AS rows_loaded
FROM documents LEFT JOIN faults USING (response_id)
