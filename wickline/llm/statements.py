"""Reference SQL queries (DuckDB dialect) that give the expected results of some text jobs in tests."""

from string import ascii_lowercase, ascii_uppercase

_LOWERCASE_TEXT_SQL = (
    f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
)

NEAR_DUPLICATE_GROUPS = rf"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x20\x09-\x0D]+') AS w FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id, shingle
    FROM (
        SELECT *, concat_ws(' ', word, lead(word) OVER o, lead(word, 2) OVER o) AS shingle
        FROM (
            SELECT doc_id, len(w) AS n, unnest(w) AS word, generate_subscripts(w, 1) AS i FROM words
        )
        WINDOW o AS (PARTITION BY doc_id ORDER BY i)
    )
    WHERE i <= greatest(n - 2, 1)
),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT a.doc_id AS one, b.doc_id AS other
    FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, links.other FROM reached JOIN links ON reached.other = links.one
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, min(other) AS component_id,
    doc_id = min(other) AS kept
FROM reached LEFT JOIN (SELECT DISTINCT doc_id, size FROM sized) USING (doc_id)
GROUP BY doc_id, size
"""

NEAREST_VECTORS = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
),
scores AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_inner_product(q.vector, v.vector)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id <> v.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
    vec_id, score
FROM scores
QUALIFY rank <= 5
"""

_WORDS_SQL = (
    rf"regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

BENCHMARK_OVERLAP = f"""
WITH words AS (SELECT doc_id, {_WORDS_SQL} AS w FROM documents),
items AS (SELECT item_id, {_WORDS_SQL} AS w, least(len(w), 13) AS size FROM benchmark),
windows AS (
    SELECT item_id, size, array_to_string(w[i:i + size - 1], ' ') AS phrase
    FROM items, unnest(range(1, len(w) - size + 2)) AS starts(i)
    WHERE size > 0
),
ahead AS (
    SELECT doc_id, i,
        list(word) OVER (
            PARTITION BY doc_id ORDER BY i ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING
        ) AS w
    FROM (SELECT doc_id, unnest(w) AS word, generate_subscripts(w, 1) AS i FROM words)
),
phrases AS (
    SELECT doc_id, i, size, array_to_string(w[1:size], ' ') AS phrase
    FROM ahead JOIN (SELECT DISTINCT size FROM windows) ON size <= len(w)
),
hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit,
        list_sort(list_distinct(list(item_id::TEXT))) AS ids
    FROM phrases JOIN windows USING (size, phrase), unnest(range(i, i + size)) AS places(place)
    GROUP BY doc_id
)
SELECT doc_id, len(w) AS n_words, coalesce(hits.n_hit, 0) AS n_hit,
    coalesce(len(ids), 0) AS n_items,
    sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256,
    coalesce(20 * hits.n_hit >= len(w), false) AS contaminated
FROM words LEFT JOIN hits USING (doc_id)
"""

IMPORTANCE_SAMPLE = f"""
WITH words AS (
    SELECT doc_id, true AS is_raw, unnest({_WORDS_SQL}) AS word FROM documents
    UNION ALL
    SELECT NULL, false, unnest({_WORDS_SQL}) FROM benchmark
),
bits AS (
    SELECT word,
        [get_bit(encode(word)::BIT, xor(i, 7)::INT)::BIGINT FOR i IN range(8 * strlen(word))]
            AS bits
    FROM (SELECT DISTINCT word FROM words)
),
-- CRC-32, bit by bit, with its reflected polynomial.
buckets AS (
    SELECT word,
        xor(4294967295, list_reduce(
            bits, lambda crc, b: xor(crc >> 1, (xor(crc, b) & 1) * 3988292384), 4294967295
        )) % 10000 AS bucket
    FROM bits
),
counts AS (
    SELECT bucket, count_if(is_raw)::DOUBLE AS s, count_if(NOT is_raw)::DOUBLE AS t
    FROM words JOIN buckets USING (word)
    GROUP BY bucket
),
gains AS (
    SELECT bucket, floor(1000 * ln(
        (t + 1) * (sum(s) OVER () + 10000) / ((s + 1) * (sum(t) OVER () + 10000))
    ))::BIGINT AS gain
    FROM counts
),
weights AS (
    SELECT doc_id, count(gain) AS n_features, coalesce(sum(gain), 0)::BIGINT AS weight,
        ('0x' || sha256('2024:' || doc_id)[:8])::BIGINT AS h
    FROM documents
    LEFT JOIN (words JOIN buckets USING (word) JOIN gains USING (bucket)) USING (doc_id)
    GROUP BY doc_id
),
scores AS (
    SELECT * EXCLUDE (h), weight + floor(-1000 * ln(-ln((h + 0.5e0) / 4294967296)))::BIGINT AS score
    FROM weights
)
SELECT *, if(
    n_features >= 20 AND 10 * row_number() OVER best <= count(*) OVER peers,
    row_number() OVER best, NULL
) AS rank
FROM scores
WINDOW peers AS (PARTITION BY n_features >= 20), best AS (peers ORDER BY score DESC, doc_id)
"""

TOP_COLLOCATIONS = rf"""
WITH pieces AS (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS w
    FROM (
        SELECT coalesce(lang, 'und') AS lang,
            unnest(regexp_split_to_array({_LOWERCASE_TEXT_SQL}, '[.,;:!?\x0A-\x0D]')) AS piece
        FROM documents
    )
),
counts AS (
    SELECT lang, size, [one, two, three][:size] AS w, count(*) AS f
    FROM (SELECT lang, unnest(w) AS one, unnest(w[2:]) AS two, unnest(w[3:]) AS three FROM pieces),
        range(1, 4) AS sizes(size)
    WHERE [one, two, three][size] IS NOT NULL
    GROUP BY ALL
),
candidates AS (SELECT * FROM counts WHERE size > 1 AND f >= 10),
subsumed AS (
    SELECT lang, unnest([w[:2], w[2:]]) AS w, f FROM candidates WHERE size = 3
),
cuts AS (
    SELECT c.lang, array_to_string(c.w, ' ') AS phrase, c.f AS a, head.f AS l, rest.f AS r,
        (1000000::HUGEINT * a * a // (l::HUGEINT * r))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, size)) AS k FROM candidates) c
    JOIN counts head ON head.lang = c.lang AND head.w = c.w[:k]
    JOIN counts rest ON rest.lang = c.lang AND rest.w = c.w[k + 1:]
    ANTI JOIN subsumed s ON s.lang = c.lang AND s.w = c.w AND 100 * s.f >= 50 * c.f
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.w ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM cuts JOIN (SELECT lang, sum(len(w))::BIGINT AS n FROM pieces GROUP BY lang) USING (lang)
QUALIFY rank <= 2000
"""
