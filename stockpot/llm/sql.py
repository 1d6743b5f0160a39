"""Reference implementations of selected queries in plain DuckDB SQL, used by the tests to compute expected results."""

_WORDS_SQL = r"""
SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
"""

EXACT_DUPLICATE_GROUPS = r"""
WITH texts AS (
    SELECT doc_id, length(coalesce(text, '')) AS chars,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS bare
    FROM documents
)
SELECT doc_id, first(doc_id) OVER (PARTITION BY bare ORDER BY chars DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY bare) AS group_size, doc_id = keep_id AS kept, sha256(bare) AS text_sha256
FROM texts
"""

NEAR_DUPLICATE_CLASSES = f"""
WITH RECURSIVE split AS ({_WORDS_SQL}),
sets AS (
    SELECT doc_id, list_distinct([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(2, len(words) - 3))])
           AS shingles
    FROM split WHERE len(words) > 0
),
held AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT one.doc_id, other.doc_id AS partner
    FROM held one JOIN held other ON one.shingle = other.shingle AND one.doc_id != other.doc_id
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 5 * count(*) >= 4 * (one.size + other.size - count(*))
),
reached AS (
    SELECT doc_id, doc_id AS origin FROM documents
    UNION SELECT partner, origin FROM reached JOIN links USING (doc_id)
)
SELECT doc_id, min(origin) AS class_id, (SELECT count(*) FROM links WHERE links.doc_id = reached.doc_id) AS n_links,
       doc_id = min(origin) AS kept
FROM reached GROUP BY doc_id
"""

REPEATED_PASSAGE_REMOVALS = f"""
WITH split AS ({_WORDS_SQL}),
placed AS (
    SELECT doc_id, len(words) AS total, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM split
),
passages AS (
    SELECT *, string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
              AS passage
    FROM placed
),
judged AS (SELECT *, place + 49 <= total AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS repeats FROM passages),
covered AS (
    SELECT doc_id, place, word, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS removed
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""

SOURCE_DIVERGENCES = r"""
WITH docs AS (SELECT doc_id, coalesce(lang, '') AS lang, coalesce(source, '') AS source, text FROM documents),
uses AS (
    SELECT doc_id, lang, source, translate(unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')),
                                           'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS term
    FROM docs
),
kept AS (SELECT lang, term FROM uses GROUP BY ALL HAVING count(DISTINCT doc_id) >= 30),
counts AS (
    SELECT lang, source, term, count(doc_id)::hugeint AS n
    FROM (SELECT DISTINCT lang, source FROM docs) JOIN kept USING (lang) LEFT JOIN uses USING (lang, source, term)
    GROUP BY ALL
),
shares AS (
    SELECT *, 1 + 1000000000 * (n + 5) // sum(n + 5) OVER own AS p,
           1 + 1000000000 * (sum(n) OVER (PARTITION BY lang, term) + 5)
               // (sum(n) OVER (PARTITION BY lang) + 5 * count(*) OVER own) AS q
    FROM counts WINDOW own AS (PARTITION BY lang, source)
),
padded AS (SELECT lang, source, term, p FROM shares UNION ALL SELECT DISTINCT lang, source, '', 0 FROM docs),
parts AS (
    SELECT lang, one.source, 'pair' AS part, other.source AS item, sum(abs(one.p - other.p))::bigint AS value
    FROM padded one JOIN padded other USING (lang, term) WHERE one.source != other.source GROUP BY ALL
    UNION ALL SELECT lang, source, 'term', term, (p - q)::bigint FROM shares WHERE n > 0 AND p > q
)
SELECT *, (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::int AS rank
FROM parts QUALIFY part = 'pair' OR rank <= 50
"""

NEAREST_EMBEDDINGS = """
WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::double) FOR x IN embedding] AS vector
    FROM embeddings WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
),
scores AS (
    SELECT query.vec_id AS query_id, other.vec_id, list_inner_product(query.vector, other.vector)::bigint AS score
    FROM vectors query JOIN vectors other ON query.vec_id != other.vec_id WHERE query.vec_id % 100 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::int AS rank, vec_id, score
FROM scores QUALIFY rank <= 10
"""
