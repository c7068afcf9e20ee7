"""Helpers for loading tables as lists and normalizing individual text values."""

from __future__ import annotations

import json
import re
import unicodedata
from collections import Counter, defaultdict
from collections.abc import Iterable
from functools import cache
from itertools import permutations

import pyarrow.parquet as pq

# Units with an optional plural form, units without one, and preparation and size descriptors.
COUNTABLE_UNITS = (
    "bottle can cup gram jar kilogram lb liter litre milliliter millilitre ounce package packet pound "
    "tablespoon teaspoon"
).split()
UNITS = {
    *COUNTABLE_UNITS,
    *(unit + "s" for unit in COUNTABLE_UNITS),
    *"dash g kg l ml oz pinch tbsp tsp".split(),
}
DESCRIPTORS = set(
    "beaten chopped cold crushed diced divided dried fresh grated ground large medium melted minced optional peeled "
    "seeded shredded sliced small softened warm whole".split()
)
# (whole-word pattern, singular replacement) pairs; the first matching rule is applied.
SINGULARIZATION_RULES = (
    (r"(asparagus|couscous|molasses|.{1,3})", r"\1"),
    (r"(.*)ies", r"\1y"),
    (r"(.*o)es", r"\1"),
    (r"(.{2,}[^sz])es", r"\1"),
    (r"(.*[^su])s", r"\1"),
    (r"(.*)", r"\1"),
)


class Tables:
    def __init__(self, folder: str) -> None:
        self.folder = folder

    def table(self, name: str) -> list[dict]:
        return _read_parquet(f"{self.folder}/{name}.parquet")

    def requests(self, name: str) -> list[dict]:
        return list({row["query_id"]: row for row in self.table(name)}.values())


@cache
def _read_parquet(path: str) -> list[dict]:
    return pq.read_table(path).to_pylist()


def group(pairs: Iterable[tuple]) -> dict[object, list]:
    groups = defaultdict(list)
    for group_key, value in pairs:
        groups[group_key].append(value)
    return dict(groups)


def first(items: Iterable, k: int) -> list[tuple]:
    """Return the ``k`` smallest items as (rank, item) pairs, with ranks starting at 1."""
    return list(enumerate(sorted(items)[:k], 1))


def count_pairs(item_sets: Iterable[set]) -> Counter:
    return Counter(pair for items in item_sets for pair in permutations(items, 2))


def load_json(text: str):
    """Parse ``text`` as strict JSON, returning None if it is invalid."""
    try:
        return json.loads(text, parse_constant=int)
    except ValueError:
        return None


def folded(text: str) -> str:
    return " and ".join(unicodedata.normalize("NFKC", text).lower().split("&"))


def _remove_words(words: set[str], text: str) -> str:
    return re.sub(r"\w+", lambda word: " " if word[0] in words else word[0], text)


def stripped(text: str) -> str:
    without_parentheticals = re.sub(r"(?s)\(.*?\)", " ", folded(text))
    return _remove_words(
        UNITS, re.sub(r"\b\d+(\.\d+)?(/\d+(\.\d+)?)?\b", " ", without_parentheticals)
    )


def normalize_words(text: str) -> str | None:
    return " ".join(re.findall("[a-z0-9-]+", text)).strip(" -") or None


def cleaned(text: str) -> str | None:
    return normalize_words(
        _remove_words(
            DESCRIPTORS, re.sub(r"\b(extra[ -]virgin|to taste)\b", " ", stripped(text))
        )
    )


def singular(word: str) -> str:
    return next(
        match.expand(replacement)
        for pattern, replacement in SINGULARIZATION_RULES
        if (match := re.fullmatch(pattern, word))
    )


@cache
def key(text: str) -> str | None:
    return " ".join(map(singular, re.findall(r"\S{2,}", cleaned(text) or ""))) or None


def tokens(text: str) -> list[str]:
    return re.sub("[^a-z0-9]", " ", unicodedata.normalize("NFKC", text).lower()).split()


def levenshtein_distance(left: str, right: str, max_distance: int) -> int:
    """Return the Levenshtein distance if it is at most ``max_distance``, otherwise a value above that bound."""
    if abs(len(left) - len(right)) > max_distance:
        return max_distance + 1
    first_mismatch = next(
        (i for i, (a, b) in enumerate(zip(left, right)) if a != b), None
    )
    if first_mismatch is None:
        return abs(len(left) - len(right))
    edit_offsets = ((1, 1), (1, 0), (0, 1))
    return 1 + min(
        levenshtein_distance(
            left[first_mismatch + i :], right[first_mismatch + j :], max_distance - 1
        )
        for i, j in edit_offsets
    )
