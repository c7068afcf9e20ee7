"""Normalize free-text ingredient lines to keys: ``2 large Eggs, beaten`` becomes ``egg``.

Keys are persisted and matched by equality, so the rule must stay stable even where it is crude: ``apples`` becomes
``appl`` and ``jalapeño`` becomes ``jalape``. It is not idempotent, so never apply it to an existing key.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    get,
    lit,
    lower,
    map_from_arrays,
    regexp_extract,
    regexp_replace,
    replace,
    rtrim,
    trim,
    try_element_at,
)

from mirepoix.functions.text import normalize_case

KeyRule = Callable[[Column], Column]
"""Maps a text column to a key column, with null for text that contains no ingredient name."""

# Units of measure that may take a plural 's'.
COUNTABLE_UNITS = (
    "bottle",
    "can",
    "cup",
    "gram",
    "jar",
    "kilogram",
    "lb",
    "liter",
    "litre",
    "milliliter",
    "millilitre",
    "ounce",
    "package",
    "packet",
    "pound",
    "tablespoon",
    "teaspoon",
)
# Units of measure that are matched only as written.
INVARIANT_UNITS = ("dash", "g", "kg", "l", "ml", "oz", "pinch", "tbsp", "tsp")
# Words and phrases that describe preparation or size.
DESCRIPTORS = (
    "beaten",
    "chopped",
    "cold",
    "crushed",
    "diced",
    "divided",
    "dried",
    "extra virgin",
    "extra-virgin",
    "fresh",
    "grated",
    "ground",
    "large",
    "medium",
    "melted",
    "minced",
    "optional",
    "peeled",
    "seeded",
    "shredded",
    "sliced",
    "small",
    "softened",
    "to taste",
    "warm",
    "whole",
)
# Words that look plural but must not be singularized.
INVARIANT_WORDS = ("asparagus", "couscous", "molasses")
# Maps alternative keys to the canonical key for the same ingredient.
ALIASES = {
    "garlic clov": "garlic",
    "clov garlic": "garlic",
    "confectioner sugar": "powdered sugar",
}

# Java's \b treats combining marks as letters, so word boundaries are defined explicitly. Java lookbehind steps by
# code point only if the pattern contains a character above U+FFFF, hence the redundant letter at the end.
_WORD_CHARACTER = "[\\p{L}\\p{N}_\U00020000]"
_DECIMAL = r"\p{Nd}+(?:\.\p{Nd}+)?"
_AMOUNT = f"{_DECIMAL}(?:/{_DECIMAL})?"
_PARENTHETICAL = r"\([^)]*+\)"
_END_OF_WORD = "(?![^ ])"


@dataclass(frozen=True)
class Vocabulary:
    """Word lists used for key normalization. Override any of them to support another cuisine or language."""

    counted_units: tuple[str, ...] = COUNTABLE_UNITS
    plain_units: tuple[str, ...] = INVARIANT_UNITS
    descriptors: tuple[str, ...] = DESCRIPTORS
    invariant_words: tuple[str, ...] = INVARIANT_WORDS


ENGLISH = Vocabulary()


def _alternation_pattern(words: Iterable[str]) -> str:
    """Build a regex matching any of the words, longest first, grouped by first character to limit backtracking."""
    branches = []
    for first_char, group in groupby(
        sorted(words, reverse=True), key=lambda word: word[0]
    ):
        suffixes = "|".join(re.escape(word[1:]) for word in group)
        branches.append(f"{re.escape(first_char)}(?:{suffixes})")
    return f"(?:{'|'.join(branches)})" if branches else "(?!)"


def _measure_pattern(vocabulary: Vocabulary) -> str:
    plurals = [f"{unit}s" for unit in vocabulary.counted_units]
    return f"{_AMOUNT}|{_alternation_pattern([*vocabulary.counted_units, *plurals, *vocabulary.plain_units])}"


def _strip_words(text: Column, pattern: str) -> Column:
    return regexp_replace(
        text, f"(?<!{_WORD_CHARACTER})(?:{pattern})(?!{_WORD_CHARACTER})", " "
    )


def _strip_parentheticals(text: Column) -> Column:
    return regexp_replace(text, _PARENTHETICAL, " ")


def normalize_text(text: Column) -> Column:
    """Apply NFKC normalization, lowercase the text and replace '&' with 'and'."""
    return replace(normalize_case(text), lit("&"), lit(" and "))


def strip_measures(normalized: Column, vocabulary: Vocabulary = ENGLISH) -> Column:
    """Replace each parenthetical, standalone amount and unit with a space. Tokens like ``100g`` are kept."""
    return _strip_words(_strip_parentheticals(normalized), _measure_pattern(vocabulary))


def strip_descriptors(normalized: Column, vocabulary: Vocabulary = ENGLISH) -> Column:
    """Replace each preparation or size word with a space."""
    return _strip_words(normalized, _alternation_pattern(vocabulary.descriptors))


def clean_punctuation(normalized: Column) -> Column:
    """Collapse runs of characters other than a-z, 0-9 and '-' to one space, then trim spaces and hyphens."""
    return regexp_extract(
        regexp_replace(normalized, "[^a-z0-9-]+", " "), "[^ -](?:.*[^ -])?", 0
    )


def drop_single_characters(cleaned: Column) -> Column:
    """Remove single-character words from cleaned text."""
    return rtrim(regexp_replace(cleaned, "(?<![^ ])[^ ](?: |$)", ""))


def singularize(cleaned: Column, vocabulary: Vocabulary = ENGLISH) -> Column:
    """Singularize each word of four or more characters using suffix rules only.

    For example, ``berries`` -> ``berry``, ``tomatoes`` -> ``tomato``, ``peaches`` -> ``peach`` and
    ``cheeses`` -> ``cheese``. Words ending in 'ss' or 'us' are unchanged.
    """
    end_of_plural = f"{_END_OF_WORD}(?<!(?<![^ ]){_alternation_pattern(vocabulary.invariant_words)})"
    ies_replaced = regexp_replace(cleaned, f"ies(?<=[^ ]ies){end_of_plural}", "y")
    suffix_pattern = "es(?<=[^ ]oes|[^ ]{2}[^ sz]es)|s(?<=[^ ]{2}[^ su]s)"
    return regexp_replace(ies_replaced, f"(?:{suffix_pattern}){end_of_plural}", "")


def null_if_empty(text: Column) -> Column:
    """Convert '' to null. Unlike ``nullif(text, '')``, this evaluates an expensive ``text`` expression only once."""
    return get(array_remove(array(text), ""), 0)


def clean_ingredient_text(text: Column, vocabulary: Vocabulary = ENGLISH) -> Column:
    """Strip measures, descriptors and punctuation from an ingredient line. Return '' if nothing remains."""
    noise_pattern = (
        f"{_measure_pattern(vocabulary)}|{_alternation_pattern(vocabulary.descriptors)}"
    )
    return clean_punctuation(
        _strip_words(_strip_parentheticals(normalize_text(text)), noise_pattern)
    )


def ingredient_key(text: Column, vocabulary: Vocabulary = ENGLISH) -> Column:
    """Return the normalized key for an ingredient line or lookup query, or null if no words remain."""
    return null_if_empty(
        singularize(
            drop_single_characters(clean_ingredient_text(text, vocabulary)), vocabulary
        )
    )


def plain_key(text: Column) -> Column:
    """Return the lowercased, trimmed text as a key, or null if empty. Intended for clean catalogue names."""
    return null_if_empty(trim(lower(text)))


def apply_aliases(key: Column, aliases: Mapping[str, str] = ALIASES) -> Column:
    """Map a key to its canonical form by exact match. Aliases are not resolved transitively."""
    if not aliases:
        return key
    alias_map = map_from_arrays(lit(list(aliases)), lit(list(aliases.values())))
    return coalesce(try_element_at(alias_map, key), key)
