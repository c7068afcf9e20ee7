"""Reference SQL for the migration queries."""

from mirepoix.queries.inputs_sql import (
    KEY_CTES,
    RECIPE_CTES,
    build_with_clause,
    build_weight_ctes,
)

_LEGACY_PAIRS_CTE = """old_pairs AS (
    SELECT ingredient_a, ingredient_b, max(pair_count) AS old_count FROM ingredient_match
    WHERE ingredient_a IS NOT NULL AND ingredient_b IS NOT NULL AND pair_count IS NOT NULL GROUP BY ALL)"""
_KEY_CTES = build_with_clause(KEY_CTES, _LEGACY_PAIRS_CTE)

BACKFILL_KEY_COLUMN = "SELECT *, canonical_name AS normalized_key FROM legacy_lines"

REKEY_LEGACY_LINES = _KEY_CTES + """
SELECT *, line_count / sum(line_count) OVER (PARTITION BY canonical_name) AS name_share
FROM (
    SELECT coalesce(canonical_name, '') AS canonical_name, coalesce(normalized_key, '') AS normalized_key,
        count(*) AS line_count, count(DISTINCT recipe_id) AS recipe_count
    FROM legacy_lines JOIN texts USING (raw_text) GROUP BY ALL)"""

MERGE_LEGACY_PAIRS = _KEY_CTES + """
SELECT ingredient_a, ingredient_b, coalesce(pair_count, old_count) AS pair_count,
    if(pairs.pair_count IS NULL, 'legacy', 'current') AS source
FROM pairs FULL JOIN old_pairs USING (ingredient_a, ingredient_b)"""

UPSERT_PAIRS = (
    build_with_clause(
        _LEGACY_PAIRS_CTE,
        """recounted AS (
    SELECT a.canonical_name AS ingredient_a, b.canonical_name AS ingredient_b, count(DISTINCT recipe_id) AS new_count
    FROM legacy_lines a JOIN legacy_lines b USING (recipe_id)
    WHERE a.canonical_name <> b.canonical_name GROUP BY ALL)""",
    )
    + """
SELECT ingredient_a, ingredient_b, coalesce(new_count, old_count) AS pair_count,
    CASE WHEN new_count IS NULL THEN 'kept' WHEN old_count IS NULL THEN 'inserted' ELSE 'replaced' END AS outcome
FROM recounted FULL JOIN old_pairs USING (ingredient_a, ingredient_b)"""
)

PAIR_TABLE_DIFF = (
    _KEY_CTES
    + """
SELECT ingredient_a, ingredient_b, old_count, pair_count AS new_count,
    CASE WHEN old_count IS NULL THEN 'added' WHEN pair_count IS NULL THEN 'removed' ELSE 'changed' END AS change_type
FROM pairs FULL JOIN old_pairs USING (ingredient_a, ingredient_b) WHERE old_count IS DISTINCT FROM pair_count"""
)

SPLIT_ZIP_LINES = _KEY_CTES + """
SELECT * FROM (
    SELECT recipe_id, (generate_subscripts(listed, 1) - 1)::INT AS slot, unnest(fragments) AS fragment,
        unnest(listed) AS normalized_key
    FROM (
        SELECT recipe_id, string_split(string_agg(raw_text, ',' ORDER BY pos), ',') AS fragments,
            list(normalized_key ORDER BY pos) FILTER (normalized_key IS NOT NULL) AS listed
        FROM keyed_lines GROUP BY ALL))
WHERE fragment <> '' AND normalized_key IS NOT NULL"""

_ALL_LINES_CTE = """all_lines AS (
    SELECT recipe_id, pos, raw_text FROM lines UNION ALL SELECT recipe_id, NULL, raw_text FROM legacy_lines)"""
REINDEX_STORE = (
    build_with_clause(RECIPE_CTES, _ALL_LINES_CTE, build_weight_ctes("all_lines")) + """
SELECT recipe_id, title IS NULL AS is_orphan, coalesce(line_count, 0) AS line_count,
    coalesce(posting_count, 0) AS posting_count, coalesce(match_count, 0) AS match_count, best_similarity
FROM (SELECT recipe_id, title FROM recipes)
FULL JOIN (SELECT recipe_id, count(*) AS line_count FROM all_lines GROUP BY ALL) USING (recipe_id)
LEFT JOIN (SELECT recipe_id, count(*) AS posting_count FROM postings GROUP BY ALL) USING (recipe_id)
LEFT JOIN (
    SELECT recipe_id, count(*) AS match_count, max(similarity) AS best_similarity
    FROM matches WHERE match_rank <= 5 GROUP BY ALL) USING (recipe_id)"""
)
