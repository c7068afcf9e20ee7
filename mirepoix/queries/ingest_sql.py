"""Reference SQL for the ingest queries."""

from mirepoix.queries.inputs_sql import KEY_CTES, RECIPE_CTES, build_with_clause

_RECIPE_CTES = build_with_clause(RECIPE_CTES)
_KEY_CTES = build_with_clause(
    KEY_CTES,
    """assembled AS (
    SELECT recipe_id, title, name, description, coalesce(ingredients, []) AS ingredients
    FROM recipes LEFT JOIN (
        SELECT recipe_id, list({'raw_text': raw_text, 'normalized_key': normalized_key} ORDER BY pos) AS ingredients
        FROM keyed_lines GROUP BY ALL) USING (recipe_id))""",
)

PROJECT_RECIPES = _RECIPE_CTES + "SELECT * FROM projected"
READ_RECIPE_JSON_LINES = PROJECT_RECIPES
WRITE_RECIPE_TABLES = _RECIPE_CTES + "SELECT * EXCLUDE first_record_no FROM recipes"
DEDUPE_RECIPES_FIRST_WINS = WRITE_RECIPE_TABLES
EXPLODE_INGREDIENTS = _RECIPE_CTES + "SELECT recipe_id, pos, raw_text FROM lines"
ASSEMBLE_RECIPES = _KEY_CTES + "SELECT * FROM assembled"

LIST_RECIPES_BY_TITLE = (
    _KEY_CTES
    + """
SELECT recipe_id, row_number() OVER (ORDER BY title, recipe_id) AS title_rank, * EXCLUDE recipe_id FROM assembled"""
)

RECIPES_LEFT_JOIN_LINES = (
    _KEY_CTES
    + """
SELECT recipe_id, title, pos, raw_text, normalized_key FROM recipes LEFT JOIN keyed_lines USING (recipe_id)"""
)

FULL_REFRESH = _KEY_CTES + """
SELECT (SELECT count(*) FROM records) AS records_loaded,
    (SELECT count(*) FROM raw_recipes) - (SELECT count(*) FROM records) AS records_rejected,
    (SELECT count(*) FROM recipes) AS recipe_rows,
    (SELECT count(*) FROM lines) AS line_rows,
    (SELECT count(normalized_key) FROM keyed_lines) AS keyed_lines,
    count(*) AS pair_rows, coalesce(sum(pair_count), 0)::BIGINT AS pair_total
FROM pairs"""

REPEATED_ID_CONFLICTS = _KEY_CTES + """
SELECT recipe_id, copies, first_record_no,
    (SELECT count(DISTINCT title) FROM records WHERE recipe_id = r.recipe_id) AS title_variants,
    (SELECT count(DISTINCT ingredients) FROM records WHERE recipe_id = r.recipe_id) AS list_variants,
    (SELECT count(DISTINCT normalized_key) - count(DISTINCT if(record_no = r.first_record_no, normalized_key, NULL))
        FROM keyed_lines WHERE recipe_id = r.recipe_id) AS added_keys
FROM recipes r WHERE copies > 1"""
