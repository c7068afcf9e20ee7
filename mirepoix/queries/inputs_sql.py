"""The shared steps of the queries' SQL statements.

The ``*_sql`` modules state what the queries beside them return, in DuckDB's dialect and with no regard for scale.
Tests compare the two. DuckDB only evaluates those of the steps that a statement uses.
"""

from __future__ import annotations

import unicodedata

from mirepoix.functions.ingredients import (
    COUNTABLE_UNITS,
    DESCRIPTORS,
    INVARIANT_WORDS,
    INVARIANT_UNITS,
)

# DuckDB has NFC only. NFKC is spelled out for Latin-1, spaces, letterlike symbols, fractions, ligatures and wide forms.
_UNICODE_RANGES = (
    (0xA0, 0xBF),
    (0x2000, 0x200B),
    (0x2120, 0x2123),
    (0x2150, 0x215F),
    (0xFB00, 0xFB07),
    (0xFF01, 0xFF5F),
)
_COMPATIBILITY_CHARS = "".join(
    chr(point) for block in _UNICODE_RANGES for point in range(*block)
)
_NFKC_FORMS = ", ".join(
    "'" + unicodedata.normalize("NFKC", c).replace("'", "''") + "'"
    for c in _COMPATIBILITY_CHARS
)


def folded(text: str) -> str:
    plain = f"[coalesce([{_NFKC_FORMS}][instr('{_COMPATIBILITY_CHARS}', c)], c) for c in string_split({text}, '')]"
    composed = (
        f"replace(nfc_normalize(array_to_string({plain}, '')), 'İ', 'i' || chr(775))"
    )
    return f"lower(CASE WHEN strlen({text}) > length({text}) THEN {composed} ELSE {text} END)"


def tokens(text: str) -> str:
    return f"regexp_extract_all({folded(text)}, '[a-z0-9]+')"


def clean_punctuation_sql(text: str) -> str:
    return f"nullif(trim(regexp_replace({text}, '[^a-z0-9-]+', ' ', 'g'), ' -'), '')"


def _build_normalization_ctes(name: str, texts: str) -> str:
    """Steps that give each distinct text its key. DuckDB's \\b is ASCII, so words are first put between marks."""
    number = r"\x02\p{Nd}+\x03(\.\x02\p{Nd}+\x03)?"
    units = f"({'|'.join(COUNTABLE_UNITS)})s?|{'|'.join(INVARIANT_UNITS)}"
    descriptors = (
        "|".join(DESCRIPTORS).replace(" ", r"\x03 \x02").replace("-", r"\x03-\x02")
    )
    undescribed = rf"translate(regexp_replace(marked, '\x02({descriptors})\x03', ' ', 'g'), chr(2) || chr(3), '')"
    return rf"""
{name}_steps AS (
    SELECT raw_text, replace({folded("raw_text")}, '&', ' and ') AS folded
    FROM (SELECT DISTINCT * FROM ({texts})) t(raw_text) WHERE raw_text IS NOT NULL),
{name}_cleaned AS (
    SELECT raw_text, folded, regexp_replace(marked, '[\x02\x03]', '', 'g') AS stripped,
        {clean_punctuation_sql(undescribed)} AS cleaned
    FROM (
        SELECT *, regexp_replace(
            regexp_replace(regexp_replace(folded, '\([^)]*\)', ' ', 'g'), '[\pL\pN_]+', chr(2) || '\0' || chr(3), 'g'),
            '{number}(/{number})?|\x02({units})\x03', ' ', 'g') AS marked
        FROM {name}_steps)),
{name} AS (
    SELECT *, nullif(array_to_string([{singular("w")} for w in string_split(cleaned, ' ') if length(w) > 1], ' '), '')
        AS normalized_key
    FROM {name}_cleaned)"""


def singular(word: str) -> str:
    return f"""CASE
        WHEN length({word}) <= 3 OR {word} IN {INVARIANT_WORDS} THEN {word}
        WHEN {word} LIKE '%ies' THEN left({word}, -3) || 'y'
        WHEN regexp_matches({word}, '(o|..[^sz])es$') THEN left({word}, -2)
        WHEN regexp_matches({word}, '[^su]s$') THEN left({word}, -1)
        ELSE {word} END"""


def _flights(name: str, condition: str) -> str:
    """Steps from the events that meet a condition to their flights with capacity."""
    details = "origin_iata, origin_icao, destination_iata, destination_icao, equipment, operator, registration"
    order = f"event_date, event_time, flight, {details}"
    fields = ", ".join(
        f"coalesce({field}, '') AS {field}" for field in order.split(", ")
    )
    return f"""
{name}_flights AS (
    SELECT flight_id, flight AS flight_number, event_date AS flight_date, {details}
    FROM (
        SELECT flight_id, {fields}
        FROM flight_events WHERE flight_id <> '' AND {condition})
    QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY ({order}) DESC) = 1),
{name} AS (
    SELECT f.*, if(code_icao IS NULL, 'Unknown Aircraft', full_name) AS aircraft_name,
        if(code_icao IS NULL, 'unknown_aircraft', category) AS category,
        volume AS volume_m3, payload AS payload_kg, code_icao IS NOT NULL AS is_known
    FROM {name}_flights f LEFT JOIN aircraft_types ON nullif(equipment, '') = code_icao)"""


def build_with_clause(*steps: str) -> str:
    """The start of a statement that can use these steps."""
    return f"WITH RECURSIVE {', '.join(steps)}\n"


RECIPE_CTES = """
projected AS (
    SELECT record_no, id AS recipe_id, coalesce(nullif(title, ''), name, '') AS title, coalesce(name, '') AS name,
        coalesce(description, '') AS description, coalesce(ingredients, []) AS ingredients
    FROM raw_recipes),
records AS (
    SELECT * FROM projected WHERE recipe_id IS NOT NULL AND len([x for x in ingredients if x IS NULL]) = 0),
recipes AS (
    SELECT recipe_id, arg_min(title, record_no) AS title, arg_min(name, record_no) AS name,
        arg_min(description, record_no) AS description, count(*) AS copies,
        sum(len(ingredients))::BIGINT AS line_count, min(record_no) AS first_record_no
    FROM records GROUP BY recipe_id),
lines AS (
    SELECT recipe_id, (row_number() OVER (PARTITION BY recipe_id ORDER BY record_no, place) - 1)::INT AS pos,
        raw_text, record_no
    FROM (SELECT *, unnest(ingredients) AS raw_text, generate_subscripts(ingredients, 1) AS place FROM records)),
uploads AS (
    SELECT DISTINCT query_id, uploaded_at, recipe.name AS name, [x.name for x in recipe.ingredients] AS ingredients
    FROM recipe_uploads
    WHERE recipe.name IS NOT NULL
        AND len([1 for x in recipe.ingredients if x.name IS NULL OR x.quantity IS NULL]) = 0)"""

RECIPE_COUNT = "(SELECT count(*) FROM recipes)"

_ALL_TEXTS = """
    SELECT unnest(ingredients) FROM raw_recipes UNION ALL SELECT unnest(ingredients) FROM uploads
    UNION ALL SELECT ingredient FROM ingredient_lookups UNION ALL SELECT raw_text FROM legacy_lines"""

KEY_CTES = f"""{RECIPE_CTES}, {_build_normalization_ctes("texts", _ALL_TEXTS)},
keyed_lines AS (SELECT lines.*, normalized_key FROM lines JOIN texts USING (raw_text)),
key_sets AS (SELECT DISTINCT recipe_id, normalized_key AS ingredient FROM keyed_lines WHERE normalized_key IS NOT NULL),
key_counts AS (SELECT ingredient, count(*) AS recipe_count FROM key_sets GROUP BY ALL),
baskets AS (SELECT recipe_id, list(ingredient ORDER BY ingredient) AS items FROM key_sets GROUP BY ALL),
pairs AS (
    SELECT ingredient_a, ingredient_b, count(*) AS pair_count
    FROM (
        SELECT ingredient_a, unnest(items) AS ingredient_b
        FROM (SELECT items, unnest(items) AS ingredient_a FROM baskets))
    WHERE ingredient_a <> ingredient_b GROUP BY ALL),
partners AS (
    SELECT ingredient_a AS ingredient,
        row_number() OVER (PARTITION BY ingredient_a ORDER BY pair_count DESC, ingredient_b)::INT AS partner_rank,
        ingredient_b AS partner, pair_count
    FROM pairs),
upload_keys AS (
    SELECT DISTINCT query_id, normalized_key AS ingredient
    FROM (SELECT query_id, unnest(ingredients) AS raw_text FROM uploads) JOIN texts USING (raw_text)
    WHERE normalized_key IS NOT NULL)"""


def build_weight_ctes(lines: str) -> str:
    """Steps from the recipes and a table of their lines to the postings and the uploads' matches."""
    return f"""
recipe_texts AS (
    SELECT recipe_id, concat_ws(' ', title, string_agg(raw_text, ' ' ORDER BY pos)) AS text
    FROM recipes LEFT JOIN {lines} USING (recipe_id) GROUP BY recipe_id, title),
recipe_tokens AS (SELECT recipe_id, {tokens("text")} AS tokens FROM recipe_texts),
term_counts AS (
    SELECT recipe_id, token, count(*) AS term_count, count(*) / any_value(total) AS tf
    FROM (SELECT recipe_id, unnest(tokens) AS token, len(tokens) AS total FROM recipe_tokens) GROUP BY ALL),
vocabulary AS (
    SELECT *, ln((n_docs + 1) / (df + 1)) + 1 AS idf
    FROM (SELECT token, count(*) AS df, {RECIPE_COUNT} AS n_docs FROM term_counts GROUP BY token)),
postings AS (
    SELECT token, recipe_id, term_count, tf * idf AS tfidf,
        tf * idf / sqrt(sum((tf * idf) ** 2) OVER (PARTITION BY recipe_id)) AS weight
    FROM term_counts JOIN vocabulary USING (token)),
upload_terms AS (
    SELECT query_id, token, count(*) AS upload_count, coalesce(any_value(df), 0) AS df,
        coalesce(any_value(idf), ln({RECIPE_COUNT} + 1) + 1) AS idf
    FROM (
        SELECT query_id, unnest({tokens("text")}) AS token
        FROM (SELECT query_id, concat_ws(' ', name, array_to_string(ingredients, ' ')) AS text FROM uploads))
    LEFT JOIN vocabulary USING (token) GROUP BY query_id, token),
shared AS (
    SELECT query_id, recipe_id, token, upload_weight, weight AS recipe_weight,
        upload_tf * idf * tfidf AS product
    FROM (
        SELECT *, upload_count / sum(upload_count) OVER (PARTITION BY query_id) AS upload_tf,
            upload_count * idf / sqrt(sum((upload_count * idf) ** 2) OVER (PARTITION BY query_id)) AS upload_weight
        FROM upload_terms)
    JOIN postings USING (token)),
matches AS (
    SELECT query_id,
        row_number() OVER (PARTITION BY query_id ORDER BY similarity DESC, title, recipe_id)::INT AS match_rank,
        recipe_id, title, similarity, shared_tokens, dot
    FROM (
        SELECT query_id, recipe_id, round(sum(upload_weight * recipe_weight), 4) AS similarity,
            count(*) AS shared_tokens, sum(product) AS dot
        FROM shared GROUP BY ALL)
    JOIN recipes USING (recipe_id))"""


WEIGHT_CTES = build_weight_ctes("lines")

FLIGHT_CTES = ",".join(
    [
        _flights("capacity", "true"),
        _flights("first_load", "source_file < '2024-05-13'"),
        _flights("second_load", "source_file >= '2024-05-13'"),
    ]
)
