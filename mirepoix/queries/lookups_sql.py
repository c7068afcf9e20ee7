"""Reference SQL for the lookup queries."""

from mirepoix.queries.inputs_sql import KEY_CTES, build_with_clause

LOOKUP_CTES = build_with_clause(
    KEY_CTES,
    """lookups AS (
    SELECT DISTINCT query_id, requested_at, ingredient AS typed, coalesce(result_limit, 10) AS result_limit,
        CASE WHEN coalesce(ingredient, '') = '' THEN 'ingredient'
            WHEN result_limit NOT BETWEEN 1 AND 50 THEN 'result_limit' END AS fault
    FROM ingredient_lookups),
asked AS (
    SELECT lookups.*, coalesce(normalized_key, '') AS ingredient
    FROM lookups JOIN texts ON typed = raw_text WHERE fault IS NULL),
answers AS (
    SELECT query_id, partner_rank, ingredient, partner, pair_count
    FROM asked JOIN partners USING (ingredient) WHERE partner_rank <= result_limit)""",
)
_PARTNER_LIST = (
    "list({'ingredient': partner, 'count': pair_count} ORDER BY partner_rank)"
)

VALIDATE_LOOKUPS = (
    LOOKUP_CTES
    + "SELECT query_id, typed AS ingredient, result_limit, fault FROM lookups"
)
FILTER_PAIRS_BY_KEY = (
    LOOKUP_CTES
    + "SELECT * FROM pairs WHERE ingredient_a IN (SELECT ingredient FROM asked)"
)
TOP_PARTNERS = LOOKUP_CTES + "SELECT * FROM answers"

INGREDIENT_COOCCURRENCE = (
    LOOKUP_CTES
    + f"""
SELECT query_id, ingredient, coalesce(cooccurrence, []) AS cooccurrence,
    CASE WHEN fault IS NOT NULL THEN 'ValidationError' WHEN ingredient IS NULL THEN 'IngredientNotFoundError' END
        AS error_type,
    CASE WHEN fault IS NULL AND ingredient IS NULL THEN 'No co-occurrences found for ingredient: ''' || typed || ''''
        END AS detail
FROM lookups
LEFT JOIN (SELECT query_id, ingredient, {_PARTNER_LIST} AS cooccurrence FROM answers GROUP BY ALL) USING (query_id)"""
)

NEST_RESULTS = LOOKUP_CTES + f"""
SELECT ingredient, json_object('ingredient', ingredient, 'cooccurrence', {_PARTNER_LIST})::VARCHAR AS response
FROM partners WHERE partner_rank <= 10 GROUP BY ingredient"""

_UNKNOWN_LOOKUPS_SELECT = """
SELECT ingredient,
    CASE WHEN ingredient = '' THEN 'no_key' WHEN recipe_count > 0 THEN 'alone' ELSE 'unseen' END AS reason,
    count(*) AS lookup_count, min(requested_at) AS first_at, max(requested_at) AS last_at, min(typed) AS example_text
FROM asked LEFT JOIN key_counts USING (ingredient) ANTI JOIN partners USING (ingredient) GROUP BY ALL"""

UNKNOWN_LOOKUPS = LOOKUP_CTES + _UNKNOWN_LOOKUPS_SELECT

SUGGEST_LOOKUP_CORRECTIONS = (
    LOOKUP_CTES
    + f"""
SELECT u.ingredient, k.ingredient AS suggestion, levenshtein(u.ingredient, k.ingredient)::INT AS edit_distance
FROM (SELECT * FROM ({_UNKNOWN_LOOKUPS_SELECT}) WHERE reason = 'unseen') u
LEFT JOIN (SELECT * FROM key_counts SEMI JOIN partners USING (ingredient)) k
    ON levenshtein(u.ingredient, k.ingredient) <= 2
QUALIFY row_number() OVER (PARTITION BY u.ingredient ORDER BY edit_distance, recipe_count DESC, suggestion) = 1"""
)
