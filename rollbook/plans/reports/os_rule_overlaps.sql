-- Rows and agents per winning term and later term that also matches.
WITH matches AS (
    SELECT users_useragent, list_filter(
        ['Windows NT', 'Windows', 'Macintosh', 'Linux', 'Android', 'iPhone', 'iPad'],
        lambda term: contains(
            translate(users_useragent, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            lower(term))) AS terms
    FROM stored_users
)
SELECT terms[1] AS os, hidden_term, count(*) AS total, count(DISTINCT users_useragent) AS agents
FROM matches, unnest(terms[2:]) AS hidden(hidden_term)
GROUP BY ALL
