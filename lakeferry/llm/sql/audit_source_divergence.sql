-- Every source's smoothed shares of its language's common terms, compared with the other sources' and the language's.
WITH texts AS (
    SELECT row_number() OVER () AS document, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
),
occurrences AS (
    SELECT document, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM texts
),
vocabulary AS (
    SELECT lang, term, count(*)::HUGEINT + 5 AS smoothed
    FROM occurrences GROUP BY ALL HAVING count(DISTINCT document) >= 30
),
lang_shares AS (
    SELECT lang, term, 1 + 1000000000 * smoothed // sum(smoothed) OVER (PARTITION BY lang) AS lang_share FROM vocabulary
),
groups AS (
    SELECT DISTINCT lang, source FROM texts
),
counts AS (
    SELECT lang, source, term, count(document)::HUGEINT AS n
    FROM groups JOIN vocabulary USING (lang) LEFT JOIN occurrences USING (lang, source, term)
    GROUP BY ALL
),
shares AS (
    SELECT *, 1 + 1000000000 * (n + 5) // sum(n + 5) OVER (PARTITION BY lang, source) AS share FROM counts
),
items AS (
    SELECT one.lang, one.source, 'pair' AS part, other.source AS item, coalesce(any_value(distance), 0) AS value
    FROM groups one JOIN groups other ON one.lang = other.lang AND one.source <> other.source
    LEFT JOIN (
        SELECT lang, p.source AS p_source, q.source AS q_source, sum(abs(p.share - q.share)) AS distance
        FROM shares p JOIN shares q USING (lang, term) GROUP BY ALL
    ) distances ON distances.lang = one.lang AND p_source = one.source AND q_source = other.source
    GROUP BY ALL
    UNION ALL
    SELECT lang, source, 'term', term, share - lang_share
    FROM shares JOIN lang_shares USING (lang, term)
    WHERE n > 0 AND share > lang_share
)
SELECT lang, source, part, item, value::BIGINT AS value,
       row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INTEGER AS rank
FROM items
QUALIFY part = 'pair' OR rank <= 50
