-- Each feed's stretches of days without a usable document.
WITH documents AS (
    SELECT *, CASE WHEN json_type(doc, '$.users') = 'ARRAY' THEN json_extract(doc, '$.users[*]') END AS elements
    FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS doc FROM api_responses)
), calendar AS (
    SELECT unnest(generate_series(min(load_date), max(load_date), INTERVAL 1 DAY))::DATE AS load_date FROM documents
), missed AS (
    SELECT
        feed_id,
        load_date,
        count(response_id) AS failed,
        load_date - row_number() OVER (PARTITION BY feed_id ORDER BY load_date)::INTEGER AS stretch
    FROM (SELECT DISTINCT feed_id, calendar.load_date FROM documents, calendar)
    LEFT JOIN documents USING (feed_id, load_date)
    GROUP BY feed_id, load_date
    HAVING count(*) FILTER (len(elements) > 0) = 0
)
SELECT
    feed_id,
    min(load_date) AS first_date,
    max(load_date) AS last_date,
    count(*)::INTEGER AS days,
    sum(failed)::BIGINT AS failed_responses
FROM missed
GROUP BY feed_id, stretch
