"""Reference SQL for the queries that detect duplicates within a catalogue."""

from mirepoix.queries.inputs_sql import KEY_CTES, WEIGHT_CTES, tokens, build_with_clause

_LINK_CTES = build_with_clause(
    KEY_CTES,
    WEIGHT_CTES,
    """links AS MATERIALIZED (
    SELECT a.recipe_id, b.recipe_id AS match_id, round(sum(a.weight * b.weight), 4) AS similarity
    FROM postings a JOIN postings b USING (token) WHERE a.recipe_id <> b.recipe_id
    GROUP BY ALL HAVING similarity >= 0.8),
reachable AS (
    SELECT recipe_id, recipe_id AS origin, first_record_no FROM recipes
    UNION
    SELECT match_id, origin, first_record_no FROM reachable JOIN links USING (recipe_id)),
clusters AS (
    SELECT recipe_id, arg_min(origin, first_record_no) AS cluster_id, count(*) AS cluster_size,
        cluster_id = recipe_id AS is_kept
    FROM reachable GROUP BY recipe_id)""",
)

DUPLICATE_CLUSTERS = _LINK_CTES + "SELECT * FROM clusters"

CORPUS_DUPLICATES = _LINK_CTES + """
SELECT links.recipe_id,
    row_number() OVER (PARTITION BY links.recipe_id ORDER BY similarity DESC, title, match_id)::INT AS match_rank,
    match_id, similarity
FROM links JOIN recipes ON recipes.recipe_id = match_id QUALIFY match_rank <= 5"""

DEDUPLICATED_COOCCURRENCE = _LINK_CTES + """
SELECT a.ingredient AS ingredient_a, b.ingredient AS ingredient_b, count(*) AS pair_count,
    count(*) FILTER (is_kept) AS kept_count
FROM key_sets a JOIN key_sets b USING (recipe_id) JOIN clusters USING (recipe_id)
WHERE a.ingredient <> b.ingredient GROUP BY ALL"""

SAME_INGREDIENT_GROUPS = build_with_clause(KEY_CTES) + """
SELECT recipe_id, min(recipe_id) OVER (PARTITION BY items) AS group_id,
    count(*) OVER (PARTITION BY items) AS group_size, len(items)::INT AS key_count
FROM baskets QUALIFY group_size > 1"""

INGREDIENT_SET_MATCHES = (
    build_with_clause(
        KEY_CTES,
        "sized AS (SELECT *, count(*) OVER (PARTITION BY recipe_id) AS size FROM key_sets)",
    )
    + """
SELECT recipe_id, row_number() OVER (PARTITION BY recipe_id ORDER BY jaccard DESC, match_id)::INT AS match_rank,
    match_id, shared_keys, jaccard
FROM (
    SELECT a.recipe_id, b.recipe_id AS match_id, count(*)::INT AS shared_keys,
        count(*) / (any_value(a.size + b.size) - count(*)) AS jaccard
    FROM sized a JOIN sized b USING (ingredient) WHERE a.recipe_id <> b.recipe_id GROUP BY ALL)
WHERE jaccard >= 3 / 5 QUALIFY match_rank <= 5"""
)

DOCUMENT_DUPLICATES = f"""
WITH counts AS (
    SELECT doc_id, token, count(*) AS uses FROM (SELECT doc_id, unnest({tokens("text")}) AS token FROM documents)
    GROUP BY ALL),
weights AS (
    SELECT *, uses * (ln(((SELECT count(*) FROM documents) + 1) / (count(*) OVER (PARTITION BY token) + 1)) + 1) AS raw
    FROM counts),
units AS (SELECT doc_id, token, raw / sqrt(sum(raw * raw) OVER (PARTITION BY doc_id)) AS weight FROM weights)
SELECT doc_id, row_number() OVER (PARTITION BY doc_id ORDER BY similarity DESC, match_id)::INT AS match_rank,
    match_id, similarity
FROM (
    SELECT a.doc_id, b.doc_id AS match_id, round(sum(a.weight * b.weight), 4) AS similarity
    FROM units a JOIN units b USING (token) WHERE a.doc_id <> b.doc_id GROUP BY ALL)
WHERE similarity >= 0.8 QUALIFY match_rank <= 5"""
