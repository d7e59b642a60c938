"""Brute-force DuckDB reference queries for some of the corpus jobs, run over views named after the tables."""

NEAREST_VECTORS = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT asked.vec_id AS query_id, other.vec_id, list_dot_product(asked.vector, other.vector)::BIGINT AS score
    FROM vectors asked JOIN vectors other ON asked.vec_id <> other.vec_id
    WHERE asked.vec_id % 20 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scored
QUALIFY rank <= 20
"""

URL_VERDICTS = """
WITH rules(verdict, rule_host, rule_path) AS (
    VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'), ('allow', 'www.example.com', '/en/'),
           ('block', 'net', '/es/'), ('block', 'net', '/fr/')
), parted AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(verdict, 'allow') AS verdict
FROM parted LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""

REPEATED_PASSAGES = r"""
WITH docs AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), words AS (
    SELECT doc_id, len(words) AS n_words, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM docs
), windows AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS passage
    FROM words
), judged AS (
    SELECT *, place + 12 <= n_words AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS repeats FROM windows
), covered AS (
    SELECT doc_id, place, word,
           bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS removed
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM (SELECT doc_id FROM docs) LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""

EXACT_COPIES = r"""
WITH docs AS (
    SELECT doc_id, length(coalesce(text, '')) AS size,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
)
SELECT doc_id, first(doc_id) OVER (PARTITION BY content ORDER BY size DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY content) AS group_size, doc_id = keep_id AS kept, sha256(content) AS text_sha256
FROM docs
"""

SIMILAR_DOCUMENTS = r"""
WITH RECURSIVE docs AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, len(words) AS n_words, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM docs
), windows AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING) AS shingle
    FROM words
), shingles AS (
    SELECT DISTINCT doc_id, shingle FROM windows WHERE place = 1 OR place + 3 <= n_words
), sizes AS (
    SELECT doc_id, count(shingle) AS size FROM docs LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), overlapping AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
    SELECT one, other, 2 * shared = a.size + b.size AS is_equal
    FROM overlapping JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 85 * (a.size + b.size - shared)
), reached(doc_id, far) AS (
    SELECT doc_id, doc_id FROM docs UNION SELECT doc_id, other FROM reached JOIN links ON one = far
)
SELECT doc_id, size AS n_shingles, min(far) AS component_id,
       coalesce((SELECT min(other) FROM links WHERE one = doc_id AND is_equal), doc_id) AS class_id
FROM sizes JOIN reached USING (doc_id)
GROUP BY doc_id, size
"""

# 3988292384 is the reflected CRC-32 polynomial; 4294967295 is the initial value and final XOR mask.
BENCHMARK_LIKE_SAMPLE = r"""
WITH texts AS (
    SELECT row_number() OVER () AS text_no, is_target, doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false, doc_id, text FROM documents UNION ALL SELECT true, NULL, text FROM benchmark)
        given(is_target, doc_id, text)
), words AS (
    SELECT text_no, is_target, doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM texts
), runs AS (
    SELECT *, word || ' ' || lead(word) OVER own AS two, lead(word, 2) OVER own AS third
    FROM words WINDOW own AS (PARTITION BY text_no ORDER BY place)
), features AS (
    FROM (SELECT is_target, doc_id, place, unnest([word, two, two || ' ' || third]) AS feature FROM runs)
    WHERE feature IS NOT NULL
), spelled AS (
    SELECT feature, list_transform(regexp_extract_all(hex(feature), '..'), lambda byte: ('0x' || byte)::BIGINT) AS bytes
    FROM (SELECT DISTINCT feature FROM features)
), hashed AS (
    SELECT feature, xor(4294967295, list_reduce(
        flatten(list_transform(bytes, lambda byte: [byte, 0, 0, 0, 0, 0, 0, 0])),
        lambda crc, fed: xor(xor(crc, fed) >> 1, (xor(crc, fed) & 1) * 3988292384), 4294967295)) % 10000 AS bucket
    FROM spelled
), counts AS (
    SELECT bucket, count_if(NOT is_target) AS raw, count_if(is_target) AS wanted
    FROM features JOIN hashed USING (feature) GROUP BY bucket
), gains AS (
    SELECT bucket, floor(1000 * ln(
        (wanted + 1) * (sum(raw) OVER () + 10000) / ((raw + 1) * (sum(wanted) OVER () + 10000))))::BIGINT AS gain
    FROM counts
), scored AS (
    SELECT doc_id, count(gain) AS n_features, coalesce(sum(gain), 0)::BIGINT AS weight, max(place) >= 20 AS eligible,
           weight + floor(-1000 * ln(-ln(
               (('0x' || sha256('42:' || doc_id)[:8])::BIGINT + 0.5::DOUBLE) / 4294967296)))::BIGINT AS score
    FROM documents LEFT JOIN (features JOIN hashed USING (feature) JOIN gains USING (bucket)) USING (doc_id)
    GROUP BY doc_id
), placed AS (
    SELECT *, row_number() OVER (PARTITION BY eligible ORDER BY score DESC, doc_id) AS place,
           5 * count(*) OVER (PARTITION BY eligible) // 100 AS drawn
    FROM scored
)
SELECT doc_id, n_features, weight, score, CASE WHEN eligible AND place <= drawn THEN place END AS rank FROM placed
"""

BENCHMARK_MATCHES = r"""
WITH terms AS (
    SELECT is_query, id, unnest(regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM (SELECT false, doc_id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark)
        texts(is_query, id, text)
), held AS (
    SELECT id AS doc_id, term, count(*) AS tf FROM terms WHERE NOT is_query GROUP BY ALL
), corpus AS (
    SELECT count(DISTINCT doc_id) AS documents, sum(tf) AS all_terms FROM held
), postings AS (
    SELECT doc_id, term, tf,
           floor(1000 * ln((2 * documents + 2) / (2 * count(*) OVER (PARTITION BY term) + 1)))::BIGINT AS weight,
           25 + 75 * sum(tf) OVER (PARTITION BY doc_id) * documents // all_terms AS relative_length
    FROM held, corpus
), scored AS (
    SELECT id AS item_id, doc_id, sum(weight * (1000000000 * tf // (1000 * tf + 8 * relative_length)))::BIGINT AS score
    FROM terms JOIN postings USING (term) WHERE is_query GROUP BY ALL
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank, doc_id, score
FROM scored
WHERE score > 0
QUALIFY rank <= 10
"""
