"""Brute-force DuckDB reference implementations of the corpus queries that have exact results. Ids must be unique."""

_WORDS = r"regexp_extract_all(coalesce({}, ''), '[^\x20\x09-\x0D]+')"
_ASCII_LOWER = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

TOP_SCORING_EMBEDDINGS = """
WITH rounded AS (
    SELECT vec_id, [floor(64 * x::DOUBLE)::BIGINT FOR x IN embedding] AS weights
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT asking.vec_id AS query_id, other.vec_id,
        coalesce(list_sum([pair[1] * pair[2] FOR pair IN list_zip(asking.weights, other.weights)]), 0)::BIGINT AS score
    FROM rounded asking JOIN rounded other ON asking.vec_id != other.vec_id
    WHERE asking.vec_id % 20 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored
QUALIFY rank <= 20
"""

REPEATED_PASSAGES = f"""
WITH words AS (
    SELECT doc_id, unnest(listed) AS word, generate_subscripts(listed, 1) AS place
    FROM (SELECT doc_id, {_WORDS.format("text")} AS listed FROM documents)
), passages AS (
    SELECT *, string_agg(word, ' ') OVER onward AS passage, count(*) OVER onward AS length
    FROM words
    WINDOW onward AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
), starts AS (
    SELECT doc_id, word, place, length = 35 AND count(*) OVER (PARTITION BY passage) > 1 AS repeated FROM passages
), judged AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS removed FROM starts
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE sets AS (
    SELECT doc_id, len(shingles) AS size, shingles
    FROM (
        SELECT doc_id, list_distinct([
            array_to_string(words[i + 1 : i + 5], ' ') FOR i IN range(greatest(len(words) - 4, least(len(words), 1)))
        ]) AS shingles
        FROM (SELECT doc_id, {_WORDS.format(_ASCII_LOWER)} AS words FROM documents)
    )
), entries AS (
    SELECT doc_id, size, unnest(shingles) AS shingle FROM sets
), links AS (
    SELECT own.doc_id, other.doc_id AS other_id
    FROM entries own JOIN entries other ON own.shingle = other.shingle AND own.doc_id != other.doc_id
    GROUP BY own.doc_id, own.size, other.doc_id, other.size
    HAVING 100 * count(*) >= 75 * (own.size + other.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS origin FROM sets
    UNION
    SELECT other_id, origin FROM reached JOIN links USING (doc_id) WHERE origin < other_id
)
SELECT doc_id, size AS n_shingles,
    (SELECT min(origin) FROM reached WHERE reached.doc_id = sets.doc_id) AS component_id,
    (SELECT count(*) FROM links WHERE links.doc_id = sets.doc_id) AS n_links
FROM sets
"""
