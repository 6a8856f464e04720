-- What arrived on each date against what was stored.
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
), items AS (
    SELECT load_date, if(len(elements) > 0, 'document', 'bad document') AS item FROM documents
    UNION ALL
    SELECT load_date, if(len(missing) = 0, 'record', 'bad record') FROM records
    UNION ALL
    SELECT date_insertion, 'row' FROM stored_users
)
SELECT
    load_date,
    count(*) FILTER (item LIKE '%document') AS responses,
    count(*) FILTER (item = 'bad document') AS bad_documents,
    count(*) FILTER (item LIKE '%record') AS records,
    count(*) FILTER (item = 'record') AS loadable,
    count(*) FILTER (item = 'bad record') AS rejected,
    count(*) FILTER (item = 'row') AS stored_rows,
    loadable - stored_rows AS shortfall
FROM items
GROUP BY load_date
