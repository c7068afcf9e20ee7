"""Reference SQL for the co-occurrence queries."""

from mirepoix.queries.inputs_sql import KEY_CTES, RECIPE_COUNT, build_with_clause

_KEY_CTES = build_with_clause(KEY_CTES)

DISTINCT_RECIPE_KEYS = _KEY_CTES + "SELECT * FROM key_sets"
COOCCURRENCE_COUNTS = _KEY_CTES + "SELECT * FROM pairs"
TOP_PARTNERS_ALL = _KEY_CTES + "SELECT * FROM partners WHERE partner_rank <= 10"

PAIR_SELF_JOIN = (
    _KEY_CTES
    + """
SELECT recipe_id, len(items) * (len(items) - 1) AS ordered_pairs FROM baskets WHERE len(items) > 1"""
)

BASKET_TOP_PARTNERS = """
WITH items AS (
    SELECT DISTINCT l_orderkey, trim(lower(p_name), ' ') AS item
    FROM lineitem JOIN part ON l_partkey = p_partkey WHERE trim(p_name, ' ') <> '')
SELECT a.item, row_number() OVER (PARTITION BY a.item ORDER BY count(*) DESC, b.item)::INT AS partner_rank,
    b.item AS partner, count(*) AS pair_count
FROM items a JOIN items b USING (l_orderkey) WHERE a.item <> b.item GROUP BY a.item, b.item
QUALIFY partner_rank <= 10"""

PAIR_ASSOCIATION_SCORES = _KEY_CTES + f"""
SELECT pairs.*, pair_count / a.recipe_count AS confidence,
    pair_count * {RECIPE_COUNT} / (a.recipe_count * b.recipe_count) AS lift,
    pair_count / (a.recipe_count + b.recipe_count - pair_count) AS jaccard
FROM pairs JOIN key_counts a ON a.ingredient = ingredient_a JOIN key_counts b ON b.ingredient = ingredient_b
WHERE pair_count >= 5"""

_ITEMSET_CTES = build_with_clause(
    KEY_CTES,
    f"""held AS (
    SELECT recipe_id, [ingredient] AS items, recipe_count FROM key_sets JOIN key_counts USING (ingredient)
    UNION ALL
    SELECT recipe_id, list_append(items, ingredient), count(*) OVER (PARTITION BY items, ingredient)
    FROM held JOIN key_sets USING (recipe_id)
    WHERE ingredient > items[-1] AND len(items) < 4 AND recipe_count >= greatest(5, {RECIPE_COUNT} / 200)),
frequent AS (SELECT DISTINCT items, recipe_count FROM held WHERE recipe_count >= greatest(5, {RECIPE_COUNT} / 200))""",
)

FREQUENT_INGREDIENT_SETS = _ITEMSET_CTES + """
SELECT array_to_string(items, ',') AS ingredients, len(items)::INT AS set_size, recipe_count
FROM frequent WHERE len(items) > 1"""

INGREDIENT_ASSOCIATION_RULES = _ITEMSET_CTES + f"""
SELECT array_to_string(given.items, ',') AS antecedent, consequent, whole.recipe_count,
    whole.recipe_count / given.recipe_count AS confidence,
    confidence / (key_counts.recipe_count / {RECIPE_COUNT}) AS lift
FROM (SELECT *, unnest(items) AS consequent FROM frequent) whole
JOIN frequent given ON given.items = [x for x in whole.items if x <> consequent]
JOIN key_counts ON ingredient = consequent
WHERE confidence >= 0.5"""

INGREDIENT_SUBSTITUTES = (
    build_with_clause(
        KEY_CTES,
        f"""common AS (SELECT * FROM key_counts WHERE recipe_count >= greatest(5, {RECIPE_COUNT} / 1000)),
profiles AS (
    SELECT ingredient, recipe_count, partner,
        pair_count / sqrt(sum(pair_count * pair_count) OVER (PARTITION BY ingredient)) AS weight
    FROM partners JOIN common USING (ingredient) WHERE partner IN (SELECT ingredient FROM common))""",
    )
    + f"""
SELECT ingredient_a AS ingredient,
    row_number() OVER (PARTITION BY ingredient_a ORDER BY similarity DESC, ingredient_b)::INT AS substitute_rank,
    ingredient_b AS substitute, similarity
FROM (
    SELECT a.ingredient AS ingredient_a, b.ingredient AS ingredient_b, a.recipe_count * b.recipe_count AS by_chance,
        round(sum(a.weight * b.weight), 4) AS similarity
    FROM profiles a JOIN profiles b USING (partner) WHERE a.ingredient <> b.ingredient GROUP BY ALL)
LEFT JOIN pairs USING (ingredient_a, ingredient_b)
WHERE coalesce(pair_count, 0) * {RECIPE_COUNT} < by_chance
QUALIFY substitute_rank <= 5"""
)

SUGGEST_UPLOAD_INGREDIENTS = _KEY_CTES + """
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, ingredient)::INT AS suggestion_rank,
    ingredient, score, paired_keys
FROM (
    SELECT query_id, partner AS ingredient, sum(pair_count)::BIGINT AS score, count(*) AS paired_keys
    FROM upload_keys JOIN partners USING (ingredient) GROUP BY query_id, partner)
ANTI JOIN upload_keys USING (query_id, ingredient)
QUALIFY suggestion_rank <= 10"""

_NODE_COUNT = "(SELECT count(*) FROM nodes)"

INGREDIENT_PAGERANK = (
    build_with_clause(
        KEY_CTES,
        """nodes AS (
    SELECT ingredient, count(*) AS partner_count, sum(pair_count)::BIGINT AS strength FROM partners GROUP BY ALL)""",
        f"scores_0 AS (SELECT ingredient, 1 / {_NODE_COUNT} AS score FROM nodes)",
        *[
            f"""scores_{step + 1} AS (
        SELECT partner AS ingredient, 0.15 / {_NODE_COUNT} + 0.85 * sum(score * pair_count / strength) AS score
        FROM scores_{step} JOIN nodes USING (ingredient) JOIN partners USING (ingredient) GROUP BY partner)"""
            for step in range(20)
        ],
    )
    + "SELECT * FROM nodes JOIN scores_20 USING (ingredient)"
)
