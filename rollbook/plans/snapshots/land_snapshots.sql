-- The latest response per load date and URL.
SELECT
    load_date,
    source_url,
    response_id,
    strlen(body) AS body_bytes,
    sha256(body) AS body_sha256,
    count(*) OVER (PARTITION BY load_date, source_url) - 1 AS replaced
FROM api_responses
QUALIFY row_number() OVER (PARTITION BY load_date, source_url ORDER BY fetched_at DESC, response_id DESC) = 1
