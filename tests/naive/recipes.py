"""Naive reference implementations of recipe ingestion, ingredient key normalization and migrations."""

from __future__ import annotations

import re
from collections import Counter
from functools import cached_property

from tests.naive.basics import (
    Tables,
    cleaned,
    levenshtein_distance,
    folded,
    group,
    key,
    load_json,
    count_pairs,
    normalize_words,
    singular,
    stripped,
)


def header(record: dict) -> tuple:
    name = record.get("name") or ""
    return (
        record["id"],
        record.get("title") or name,
        name,
        record.get("description") or "",
    )


def get_ingredient_lines(*records: dict) -> list[str]:
    return [line for record in records for line in record.get("ingredients") or []]


def get_ingredient_keys(*records: dict) -> set[str]:
    return set(map(key, get_ingredient_lines(*records))) - {None}


def group_by_id(records: list[dict]) -> dict[str, list[dict]]:
    return group((record["id"], record) for record in records)


def count_ingredient_pairs(records: list[dict]) -> Counter:
    return count_pairs(
        get_ingredient_keys(*copies) for copies in group_by_id(records).values()
    )


def parse_recipe_file(content: str) -> tuple[str, list]:
    parts = re.split(r'("(?:[^"\\]|\\.)*")', content)
    repaired = "".join(
        part if i % 2 else re.sub(r",(?=[ \t\r\n]*\])", "", part)
        for i, part in enumerate(parts)
    )
    for status, text in (("ok", content), ("repaired", repaired)):
        if isinstance(value := load_json(text), list):
            return status, value
    return "broken", []


def reject_reason(element) -> str | None:
    if not isinstance(element, dict):
        return "not_object"
    lines = element.get("ingredients", [])
    checks = {
        "id": isinstance(element.get("id"), str),
        "name": isinstance(element.get("name", ""), str),
        "title": isinstance(element.get("title"), str | None),
        "description": isinstance(element.get("description"), str | None),
        "ingredients": isinstance(lines, list)
        and all(isinstance(line, str) for line in lines),
    }
    return next((field for field, is_valid in checks.items() if not is_valid), None)


def recipe_rows(records: list[dict]) -> list[tuple]:
    return [
        (*header(copies[0]), len(copies), len(get_ingredient_lines(*copies)))
        for copies in group_by_id(records).values()
    ]


def build_load_report(records: list[dict], rejected_count: int) -> list[tuple]:
    lines = get_ingredient_lines(*records)
    pairs = count_ingredient_pairs(records)
    keyed_count = sum(key(line) is not None for line in lines)
    return [
        (
            len(records),
            rejected_count,
            len(group_by_id(records)),
            len(lines),
            keyed_count,
            len(pairs),
            pairs.total(),
        )
    ]


class Recipes(Tables):
    @cached_property
    def records(self) -> list[dict]:
        raw_records = sorted(
            self.table("raw_recipes"), key=lambda record: record["record_no"]
        )
        return [
            record
            for record in raw_records
            if record["id"] is not None and None not in get_ingredient_lines(record)
        ]

    @cached_property
    def recipes(self) -> dict[str, list[dict]]:
        return group_by_id(self.records)

    @cached_property
    def titles(self) -> dict[str, str]:
        return {
            recipe_id: header(copies[0])[1]
            for recipe_id, copies in self.recipes.items()
        }

    @cached_property
    def key_sets(self) -> dict[str, set[str]]:
        return {
            recipe_id: get_ingredient_keys(*copies)
            for recipe_id, copies in self.recipes.items()
        }

    @cached_property
    def key_counts(self) -> Counter:
        return Counter(item for items in self.key_sets.values() for item in items)

    @cached_property
    def pairs(self) -> Counter:
        return count_pairs(self.key_sets.values())

    @cached_property
    def files(self) -> list[tuple[str, str, list]]:
        return sorted(
            (row["file_name"], *parse_recipe_file(row["content"]))
            for row in self.table("recipe_files")
        )

    @cached_property
    def delivered(self) -> list[dict]:
        return [
            element
            for _, _, elements in self.files
            for element in elements
            if not reject_reason(element)
        ]

    @cached_property
    def spellings(self) -> Counter:
        return Counter(
            line
            for line in get_ingredient_lines(*self.table("raw_recipes"))
            if line is not None
        )

    @cached_property
    def legacy_pairs(self) -> dict[tuple, int]:
        non_null_rows = [
            tuple(row.values())
            for row in self.table("ingredient_match")
            if None not in row.values()
        ]
        return {(a, b): count for a, b, count in sorted(non_null_rows)}

    def read_recipe_json(self):
        for name, status, elements in self.files:
            line_lists = [
                element.get("ingredients")
                for element in elements
                if isinstance(element, dict)
            ]
            yield name, status, len(elements), sum(
                len(lines) for lines in line_lists if isinstance(lines, list)
            )

    def read_recipe_json_lenient(self):
        for name, _, elements in self.files:
            yield from (
                (name, i, *header(e), get_ingredient_lines(e))
                for i, e in enumerate(elements)
                if not reject_reason(e)
            )

    def validate_recipes(self):
        for name, _, elements in self.files:
            for position, element in enumerate(elements):
                reason = reject_reason(element)
                yield name, position, (
                    None if reason in ("not_object", "id") else element["id"]
                ), reason

    def project_recipes(self):
        return [
            (record["record_no"], *header(record), get_ingredient_lines(record))
            for record in self.table("raw_recipes")
        ]

    read_recipe_json_lines = project_recipes

    def write_recipe_tables(self):
        return recipe_rows(self.records)

    dedupe_recipes_first_wins = write_recipe_tables

    def stream_ingest_recipes(self):
        return recipe_rows(self.delivered)

    def ingest_recipes(self):
        return [
            (*pair, count)
            for pair, count in count_ingredient_pairs(self.delivered).items()
        ]

    def ingest_counts(self):
        input_count = sum(
            len(elements) + (status == "broken") for _, status, elements in self.files
        )
        return build_load_report(self.delivered, input_count - len(self.delivered))

    def full_refresh(self):
        return build_load_report(
            self.records, len(self.table("raw_recipes")) - len(self.records)
        )

    def append_recipe_batch(self):
        updated_pairs = count_ingredient_pairs(self.records + self.delivered)
        return [
            (*pair, self.pairs[pair], count)
            for pair, count in updated_pairs.items()
            if count != self.pairs[pair]
        ]

    def repeated_id_conflicts(self):
        for recipe_id, copies in self.recipes.items():
            if len(copies) > 1:
                titles = {header(copy)[1] for copy in copies}
                line_lists = {tuple(get_ingredient_lines(copy)) for copy in copies}
                added_keys = get_ingredient_keys(*copies) - get_ingredient_keys(
                    copies[0]
                )
                yield recipe_id, len(copies), copies[0]["record_no"], len(titles), len(
                    line_lists
                ), len(added_keys)

    def explode_ingredients(self):
        return [
            (recipe_id, *line)
            for recipe_id, copies in self.recipes.items()
            for line in enumerate(get_ingredient_lines(*copies))
        ]

    def normalize_ingredients(self):
        return [(*line, key(line[-1])) for line in self.explode_ingredients()]

    def filter_keyed_lines(self):
        return [line for line in self.normalize_ingredients() if line[-1]]

    def recipes_left_join_lines(self):
        lines = group(
            (recipe_id, line) for recipe_id, *line in self.normalize_ingredients()
        )
        return [
            (recipe_id, title, *line)
            for recipe_id, title in self.titles.items()
            for line in lines.get(recipe_id, [[None] * 3])
        ]

    def assemble_recipes(self):
        return [
            (
                *header(copies[0]),
                [(line, key(line)) for line in get_ingredient_lines(*copies)],
            )
            for copies in self.recipes.values()
        ]

    def list_recipes_by_title(self):
        sorted_recipes = sorted(
            self.assemble_recipes(), key=lambda recipe: (recipe[1], recipe[0])
        )
        return [
            (recipe_id, rank, *rest)
            for rank, (recipe_id, *rest) in enumerate(sorted_recipes, 1)
        ]

    def fold_text(self):
        return [(line, folded(line), count) for line, count in self.spellings.items()]

    def strip_measures(self):
        return [(line, stripped(line), count) for line, count in self.spellings.items()]

    def strip_descriptors(self):
        return [(line, cleaned(line), count) for line, count in self.spellings.items()]

    def clean_punctuation(self):
        return [
            (line, normalize_words(folded(line)), count)
            for line, count in self.spellings.items()
        ]

    def singularize_words(self):
        word_counts = Counter(
            word
            for line in self.spellings.elements()
            for word in (cleaned(line) or "").split()
        )
        return [
            (word, singular(word), count)
            for word, count in word_counts.items()
            if word[1:]
        ]

    def apply_aliases(self):
        aliases = {
            "garlic clov": "garlic",
            "clov garlic": "garlic",
            "confectioner sugar": "powdered sugar",
        }
        merged = Counter(
            alias
            for items in self.key_sets.values()
            for alias in {aliases.get(i, i) for i in items}
        )
        return [
            (item, aliases.get(item, item), n, merged[aliases.get(item, item)])
            for item, n in self.key_counts.items()
        ]

    def ingredient_frequency(self):
        for item, lines in group(
            (item, line) for *_, line, item in self.filter_keyed_lines()
        ).items():
            spellings = Counter(sorted(lines))
            n_recipes = self.key_counts[item]
            yield item, n_recipes, len(lines), len(spellings), spellings.most_common(1)[
                0
            ][0], n_recipes / len(self.recipes)

    def alias_candidates(self):
        ranked = sorted(
            (-count, item) for item, count in self.key_counts.items() if len(item) >= 5
        )
        for neg_count, item in ranked:
            candidates = (
                (other, -count)
                for count, other in ranked
                if count < neg_count and levenshtein_distance(item, other, 1) == 1
            )
            if best := next(candidates, None):
                yield item, best[0], -neg_count, best[1]

    def resolve_alias_chains(self):
        targets = {item: target for item, target, *_ in self.alias_candidates()}
        for item in targets:
            root, hops = item, 0
            while root in targets:
                root, hops = targets[root], hops + 1
            yield item, root, hops

    def backfill_key_column(self):
        return [
            (*row.values(), row["canonical_name"]) for row in self.table("legacy_lines")
        ]

    def rekey_legacy_lines(self):
        lines = self.table("legacy_lines")
        totals = Counter(row["canonical_name"] or "" for row in lines)
        groups = group(
            (
                (row["canonical_name"] or "", key(row["raw_text"]) or ""),
                row["recipe_id"],
            )
            for row in lines
        )
        return [
            (name, item, len(ids), len(set(ids)), len(ids) / totals[name])
            for (name, item), ids in groups.items()
        ]

    def merge_legacy_pairs(self):
        merged = {**self.legacy_pairs, **self.pairs}
        return [
            (*pair, count, "current" if pair in self.pairs else "legacy")
            for pair, count in merged.items()
        ]

    def upsert_pairs(self):
        names = group(
            (row["recipe_id"], row["canonical_name"])
            for row in self.table("legacy_lines")
        )
        updates = count_pairs(set(items) - {None} for items in names.values())
        for pair, count in {**self.legacy_pairs, **updates}.items():
            yield *pair, count, (
                "kept"
                if pair not in updates
                else "replaced" if pair in self.legacy_pairs else "inserted"
            )

    def pair_table_diff(self):
        for pair in {*self.pairs, *self.legacy_pairs}:
            old = self.legacy_pairs.get(pair)
            new = self.pairs.get(pair)
            if old != new:
                yield *pair, old, new, (
                    "added" if old is None else "removed" if new is None else "changed"
                )

    def split_zip_lines(self):
        for recipe_id, copies in self.recipes.items():
            lines = get_ingredient_lines(*copies)
            zipped = enumerate(
                zip(",".join(lines).split(","), filter(None, map(key, lines)))
            )
            yield from (
                (recipe_id, position, fragment, item)
                for position, (fragment, item) in zipped
                if fragment
            )

    def migrate_store(self):
        ids_by_name = group(
            (line["canonical_name"], line["recipe_id"])
            for line in self.table("legacy_lines")
        )
        partners = group(
            (a, (-count, b)) for (a, b), count in self.legacy_pairs.items()
        )
        for name in {*ids_by_name, *partners} - {None}:
            ids, ranked = ids_by_name.get(name, []), sorted(partners.get(name, []))
            yield name, len(ids), len(set(ids)), len(ranked), [
                (partner, -count) for count, partner in ranked[:10]
            ]
