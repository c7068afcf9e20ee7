"""Reference SQL for the upload queries."""

from mirepoix.queries.inputs_sql import (
    KEY_CTES,
    RECIPE_CTES,
    WEIGHT_CTES,
    build_with_clause,
)

_MATCH_CTES = build_with_clause(
    RECIPE_CTES,
    WEIGHT_CTES,
    """usable AS (
    SELECT * FROM duplicate_reviews SEMI JOIN uploads USING (query_id) SEMI JOIN recipes USING (recipe_id)
    WHERE is_duplicate IS NOT NULL),
judged AS (
    SELECT query_id, recipe_id, coalesce(dot, 0) AS dot, coalesce(similarity, 0) AS similarity
    FROM (SELECT DISTINCT query_id, recipe_id FROM usable) LEFT JOIN matches USING (query_id, recipe_id)),
upload_vectors AS (
    SELECT query_id, uploaded_at, token,
        upload_count * idf / sqrt(sum((upload_count * idf) ** 2) OVER (PARTITION BY query_id)) AS weight
    FROM upload_terms JOIN uploads USING (query_id))""",
)

PROJECT_UPLOADS = _MATCH_CTES + "SELECT query_id, name, ingredients FROM uploads"
FIND_DUPLICATES = (
    _MATCH_CTES
    + "SELECT * EXCLUDE (shared_tokens, dot) FROM matches WHERE match_rank <= 5"
)
TOP_DUPLICATES = FIND_DUPLICATES
SEARCH_INVERTED_INDEX = (
    _MATCH_CTES + "SELECT * EXCLUDE dot FROM matches WHERE match_rank <= 5"
)
SIMILARITY_JOIN = (
    _MATCH_CTES
    + "SELECT * EXCLUDE product FROM shared SEMI JOIN usable USING (query_id, recipe_id)"
)
DOT_PRODUCTS = _MATCH_CTES + "SELECT query_id, recipe_id, dot FROM judged"
COSINE_SCORES = _MATCH_CTES + "SELECT query_id, recipe_id, similarity FROM judged"
FILTER_POSITIVE_SCORES = COSINE_SCORES + " WHERE dot > 0"

DUPLICATE_RESPONSES = _MATCH_CTES + """
SELECT query_id, if(query_id IN (SELECT query_id FROM uploads), NULL, 'ValidationError') AS error_type,
    coalesce(duplicates, []) AS duplicates
FROM (SELECT DISTINCT query_id FROM recipe_uploads)
LEFT JOIN (
    SELECT query_id, list({'name': title, 'similarity': similarity} ORDER BY match_rank) AS duplicates
    FROM matches WHERE match_rank <= 5 GROUP BY ALL) USING (query_id)"""

EXPLAIN_DUPLICATE_MATCHES = _MATCH_CTES + """
SELECT query_id, token, recipe_id, upload_weight, recipe_weight, upload_weight * recipe_weight AS contribution
FROM shared JOIN matches USING (query_id, recipe_id) WHERE match_rank = 1"""

UPLOAD_BATCH_DUPLICATES = (
    _MATCH_CTES
    + """
SELECT a.query_id, b.query_id AS earlier_query_id, round(sum(a.weight * b.weight), 4) AS similarity
FROM upload_vectors a JOIN upload_vectors b USING (token)
WHERE (b.uploaded_at, b.query_id) < (a.uploaded_at, a.query_id)
GROUP BY a.query_id, b.query_id, b.uploaded_at HAVING similarity >= 0.8
QUALIFY row_number() OVER (PARTITION BY a.query_id ORDER BY similarity DESC, b.uploaded_at, b.query_id) = 1"""
)

CALIBRATE_DUPLICATE_THRESHOLD = (
    _MATCH_CTES
    + """
SELECT *, true_positives / nullif(true_positives + false_positives, 0) AS precision_rate,
    true_positives / nullif(true_positives + false_negatives, 0) AS recall_rate
FROM (
    SELECT pct::INT AS threshold_pct,
        count(*) FILTER (similarity >= pct / 100 AND is_duplicate) AS true_positives,
        count(*) FILTER (similarity >= pct / 100 AND NOT is_duplicate) AS false_positives,
        count(*) FILTER (similarity < pct / 100 AND is_duplicate) AS false_negatives,
        count(*) FILTER (similarity < pct / 100 AND NOT is_duplicate) AS true_negatives
    FROM generate_series(5, 100, 5) thresholds(pct)
    LEFT JOIN (SELECT * FROM usable JOIN judged USING (query_id, recipe_id)) ON true GROUP BY pct)"""
)

UPLOAD_CONTAINMENT_COUNTS = (
    build_with_clause(KEY_CTES)
    + """
SELECT query_id, len(wanted)::INT AS key_count, count(*) FILTER (items = wanted) AS equal_recipes,
    count(*) FILTER (len(items) < len(wanted)) AS subset_recipes,
    count(*) FILTER (len(items) > len(wanted)) AS superset_recipes
FROM (SELECT query_id, list(ingredient ORDER BY ingredient) AS wanted FROM upload_keys GROUP BY ALL)
LEFT JOIN baskets ON list_has_all(items, wanted) OR list_has_all(wanted, items) GROUP BY query_id, wanted"""
)
