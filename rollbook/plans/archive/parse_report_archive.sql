-- The archive lines that fit their section, as typed rows.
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
    id,
    date_insert,
    report_id,
    section,
    if(section = 'total', NULL, regexp_extract(line, whole_line, 1)) AS label,
    if(section = 'age', regexp_extract(line, whole_line, 2), NULL) AS gender,
    counts
FROM parsed
WHERE counts IS NOT NULL
