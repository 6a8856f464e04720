-- Each feed's total per report date, and its growth.
WITH readable AS (
    SELECT feed_id, report_date, file_id, try_cast(lines[2] AS BIGINT) AS registers
    FROM (SELECT *, regexp_split_to_array(body, '\r\n|\r|\n') AS lines FROM report_files)
    WHERE lines[1] = 'registers' AND regexp_full_match(lines[2], '[0-9]{1,12}')
    QUALIFY row_number() OVER (PARTITION BY feed_id, report_date ORDER BY file_id DESC) = 1
)
SELECT *, lag(report_date) OVER feed AS previous_date, registers - lag(registers) OVER feed AS growth
FROM readable
WINDOW feed AS (PARTITION BY feed_id ORDER BY report_date)
