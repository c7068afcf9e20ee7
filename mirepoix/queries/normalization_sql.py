"""Reference SQL for the ingredient normalization queries."""

from mirepoix.queries.inputs_sql import (
    KEY_CTES,
    RECIPE_COUNT,
    clean_punctuation_sql,
    singular,
    build_with_clause,
)

_KEY_CTES = build_with_clause(
    KEY_CTES,
    """spellings AS (
    SELECT * FROM texts JOIN (
        SELECT raw_text, count(*) AS line_count FROM (SELECT unnest(ingredients) AS raw_text FROM raw_recipes)
        GROUP BY ALL) USING (raw_text)),
aliased AS (
    SELECT *, CASE WHEN ingredient IN ('garlic clov', 'clov garlic') THEN 'garlic'
        WHEN ingredient = 'confectioner sugar' THEN 'powdered sugar' ELSE ingredient END AS aliased_key
    FROM key_sets),
proposals AS (
    SELECT a.ingredient, b.ingredient AS target, a.recipe_count, b.recipe_count AS target_recipe_count
    FROM key_counts a JOIN key_counts b ON b.recipe_count > a.recipe_count
    WHERE least(length(a.ingredient), length(b.ingredient)) >= 5
        AND CASE WHEN abs(length(a.ingredient) - length(b.ingredient)) <= 1
            THEN levenshtein(a.ingredient, b.ingredient) = 1 END
    QUALIFY row_number() OVER (PARTITION BY a.ingredient ORDER BY b.recipe_count DESC, b.ingredient) = 1),
walks AS (
    SELECT ingredient, target, 1 AS hops FROM proposals
    UNION ALL
    SELECT w.ingredient, p.target, hops + 1 FROM walks w JOIN proposals p ON p.ingredient = w.target)""",
)

NORMALIZE_INGREDIENTS = _KEY_CTES + "SELECT * EXCLUDE record_no FROM keyed_lines"
FILTER_KEYED_LINES = NORMALIZE_INGREDIENTS + " WHERE normalized_key IS NOT NULL"
FOLD_TEXT = _KEY_CTES + "SELECT raw_text, folded, line_count FROM spellings"
STRIP_MEASURES = _KEY_CTES + "SELECT raw_text, stripped, line_count FROM spellings"
STRIP_DESCRIPTORS = _KEY_CTES + "SELECT raw_text, cleaned, line_count FROM spellings"
CLEAN_PUNCTUATION = (
    _KEY_CTES
    + f"SELECT raw_text, {clean_punctuation_sql('folded')} AS words, line_count FROM spellings"
)
ALIAS_CANDIDATES = _KEY_CTES + "SELECT * FROM proposals"

RESOLVE_ALIAS_CHAINS = (
    _KEY_CTES
    + """
SELECT ingredient, arg_max(target, hops) AS final_key, max(hops) AS hops FROM walks GROUP BY ingredient"""
)

SINGULARIZE_WORDS = _KEY_CTES + f"""
SELECT word, {singular("word")} AS singular, sum(line_count)::BIGINT AS occurrences
FROM (SELECT unnest(string_split(cleaned, ' ')) AS word, line_count FROM spellings)
WHERE length(word) > 1 GROUP BY word"""

APPLY_ALIASES = _KEY_CTES + """
SELECT DISTINCT ingredient AS normalized_key, aliased_key, count(*) OVER (PARTITION BY ingredient) AS recipe_count,
    count(DISTINCT recipe_id) OVER (PARTITION BY aliased_key) AS merged_recipe_count
FROM aliased"""

INGREDIENT_FREQUENCY = _KEY_CTES + f"""
SELECT ingredient, recipe_count, sum(uses)::BIGINT AS line_count, count(*) AS spelling_count,
    first(raw_text ORDER BY uses DESC, raw_text) AS common_text, recipe_count / {RECIPE_COUNT} AS recipe_share
FROM (SELECT normalized_key AS ingredient, raw_text, count(*) AS uses FROM keyed_lines GROUP BY ALL)
JOIN key_counts USING (ingredient) GROUP BY ingredient, recipe_count"""
