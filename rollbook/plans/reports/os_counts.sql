-- Rows per operating system, numbered from the most common.
SELECT SO, count(*) AS Total, row_number() OVER (ORDER BY count(*) DESC, SO) AS position
FROM (
    SELECT coalesce(list_filter(
        ['Windows NT', 'Windows', 'Macintosh', 'Linux', 'Android', 'iPhone', 'iPad'],
        lambda term: contains(
            translate(users_useragent, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            lower(term)))[1], 'Other') AS SO
    FROM stored_users
)
GROUP BY SO
