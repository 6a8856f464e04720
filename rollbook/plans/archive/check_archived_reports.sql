-- Each archived report's sums, and whether they agree.
WITH sections(header, section, pattern) AS (
    VALUES
        ('registers', 'total', '()()([0-9]{1,12})'),
        ('users_gender,Total', 'gender', '(.*)(),([0-9]{1,12})'),
        ('AgeRange,users_gender,Total', 'age', '([^,]*),(.*),([0-9]{1,12})'),
        ('city,male,female,other', 'city', '(.*)(),([0-9]{1,12},[0-9]{1,12},[0-9]{1,12})'),
        ('SO,Total', 'os', '(.*)(),([0-9]{1,12})')
), placed AS (
    SELECT
        id,
        date_insert,
        registers AS line,
        header IS NOT NULL AS is_header,
        max(if(registers = 'registers', id, NULL)) OVER so_far AS report_id,
        last_value(header IGNORE NULLS) OVER so_far AS header
    FROM summary_lines LEFT JOIN sections ON registers = header
    WINDOW so_far AS (PARTITION BY date_insert ORDER BY id)
), matched AS (
    SELECT *, '(?s)^' || pattern || '$' AS whole_line
    FROM placed JOIN sections USING (header)
    WHERE report_id IS NOT NULL AND line <> ''
), parsed AS (
    SELECT *, string_split(nullif(regexp_extract(line, whole_line, 3), ''), ',')::BIGINT[] AS counts FROM matched
)
SELECT
    report_id,
    date_insert,
    count(*) FILTER (is_header) AS headers,
    count(*) FILTER (NOT is_header AND counts IS NULL) AS bad_lines,
    coalesce(sum(list_sum(counts)) FILTER (section = 'total'), 0)::BIGINT AS registers,
    coalesce(sum(list_sum(counts)) FILTER (section = 'gender'), 0)::BIGINT AS gender_sum,
    coalesce(sum(list_sum(counts)) FILTER (section = 'age'), 0)::BIGINT AS age_sum,
    coalesce(sum(list_sum(counts)) FILTER (section = 'city'), 0)::BIGINT AS city_sum,
    coalesce(sum(list_sum(counts)) FILTER (section = 'os'), 0)::BIGINT AS os_sum,
    headers = 5 AND count(DISTINCT section) = 5 AND bad_lines = 0 AND age_sum = registers AND os_sum = registers
        AND city_sum = gender_sum AND gender_sum <= registers AS consistent
FROM parsed
GROUP BY report_id, date_insert
