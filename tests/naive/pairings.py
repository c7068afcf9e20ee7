"""Naive reference implementations of co-occurrence, lookup and other queries on ingredient key sets."""

from __future__ import annotations

import json
from collections import Counter
from functools import cached_property
from itertools import combinations

import numpy as np

from tests.naive.basics import levenshtein_distance, first, group, key, count_pairs
from tests.naive.recipes import Recipes


def rank_partners(pairs: Counter) -> dict[str, list[tuple[str, int]]]:
    return group(
        (a, (b, -count))
        for count, (a, b) in sorted((-count, pair) for pair, count in pairs.items())
    )


def top_ten_partners(pairs: Counter) -> list[tuple]:
    return [
        (a, rank, *b)
        for a, partners in rank_partners(pairs).items()
        for rank, b in enumerate(partners[:10], 1)
    ]


def is_complete(recipe: dict | None) -> bool:
    if recipe is None or None in recipe.values():
        return False
    return all(
        item is not None and None not in item.values() for item in recipe["ingredients"]
    )


class Pairings(Recipes):
    @cached_property
    def partners(self) -> dict[str, list[tuple[str, int]]]:
        return rank_partners(self.pairs)

    @cached_property
    def upload_sets(self) -> dict[int, set[str]]:
        return {
            query_id: set(map(key, names)) - {None}
            for query_id, _, names in self.project_uploads()
        }

    @cached_property
    def valid_lookups(self) -> list[dict]:
        valid_ids = {
            query_id
            for query_id, *_, invalid_field in self.validate_lookups()
            if not invalid_field
        }
        return [
            lookup
            for lookup in self.requests("ingredient_lookups")
            if lookup["query_id"] in valid_ids
        ]

    @cached_property
    def frequent_sets(self) -> dict[tuple, int]:
        min_support = max(5, len(self.recipes) / 200)
        ids_by_item = group(
            (item, recipe_id)
            for recipe_id, items in self.key_sets.items()
            for item in items
        )
        level = {
            (item,): set(ids)
            for item, ids in ids_by_item.items()
            if len(ids) >= min_support
        }
        itemsets = dict(level)
        for _ in range(3):
            prefix_groups = group(
                (items[:-1], items) for items in sorted(level)
            ).values()
            candidates = (
                (a + b[-1:], level[a] & level[b])
                for sets in prefix_groups
                for a, b in combinations(sets, 2)
            )
            level = {items: ids for items, ids in candidates if len(ids) >= min_support}
            itemsets |= level
        return {items: len(ids) for items, ids in itemsets.items()}

    def project_uploads(self):
        complete = [
            upload
            for upload in self.requests("recipe_uploads")
            if is_complete(upload["recipe"])
        ]
        return [
            (
                u["query_id"],
                u["recipe"]["name"],
                [i["name"] for i in u["recipe"]["ingredients"]],
            )
            for u in complete
        ]

    def distinct_recipe_keys(self):
        return [
            (recipe_id, item)
            for recipe_id, items in self.key_sets.items()
            for item in items
        ]

    def pair_self_join(self):
        return [
            (recipe_id, len(items) * (len(items) - 1))
            for recipe_id, items in self.key_sets.items()
            if len(items) > 1
        ]

    def cooccurrence_counts(self):
        return [(*pair, count) for pair, count in self.pairs.items()]

    stream_cooccurrence_counts = cooccurrence_counts

    def top_partners_all(self):
        return top_ten_partners(self.pairs)

    def basket_top_partners(self):
        names = {
            part["p_partkey"]: (part["p_name"] or "").lower().strip(" ")
            for part in self.table("part")
        }
        baskets = group(
            (line["l_orderkey"], names.get(line["l_partkey"], ""))
            for line in self.table("lineitem")
        )
        return top_ten_partners(
            count_pairs(set(items) - {""} for items in baskets.values())
        )

    def pair_association_scores(self):
        for pair, count in self.pairs.items():
            a, b = (self.key_counts[item] for item in pair)
            if count >= 5:
                yield *pair, count, count / a, count * len(self.recipes) / (
                    a * b
                ), count / (a + b - count)

    def approx_frequent_pairs(self):
        return [
            (a, b, count)
            for (a, b), count in self.pairs.items()
            if a < b and count * 200 >= len(self.recipes)
        ]

    def frequent_ingredient_sets(self):
        return [
            (",".join(items), len(items), count)
            for items, count in self.frequent_sets.items()
            if items[1:]
        ]

    def ingredient_association_rules(self):
        for items, count in self.frequent_sets.items():
            for consequent in items if items[1:] else ():
                antecedent = tuple(item for item in items if item != consequent)
                confidence = count / self.frequent_sets[antecedent]
                if confidence >= 0.5:
                    lift = confidence * len(self.recipes) / self.key_counts[consequent]
                    yield ",".join(antecedent), consequent, count, confidence, lift

    def ingredient_substitutes(self):
        total, counts = len(self.recipes), self.key_counts
        frequent = [
            item for item, count in counts.items() if count >= max(5, total / 1000)
        ]
        vectors = np.array(
            [[self.pairs[a, b] for b in frequent] for a in frequent],
            dtype=float,
            ndmin=2,
        )
        dots = vectors @ vectors.T
        for i, a in enumerate(frequent):
            scored = [
                (-round(float(dots[i, j] / (dots[i, i] * dots[j, j]) ** 0.5), 4), b)
                for j, b in enumerate(frequent)
                if a != b
                and dots[i, j] > 0
                and self.pairs[a, b] * total < counts[a] * counts[b]
            ]
            yield from ((a, rank, b, -score) for rank, (score, b) in first(scored, 5))

    def suggest_upload_ingredients(self):
        for query_id, items in self.upload_sets.items():
            counts = group(
                partner for item in items for partner in self.partners.get(item, [])
            )
            scored = [
                (-sum(values), other, len(values))
                for other, values in counts.items()
                if other not in items
            ]
            yield from (
                (query_id, rank, other, -score, n_pairs)
                for rank, (score, other, n_pairs) in first(scored, 10)
            )

    def ingredient_pagerank(self):
        strength = {
            item: sum(count for _, count in partners)
            for item, partners in self.partners.items()
        }
        score = {item: 1 / len(strength) for item in strength}
        for _ in range(20):
            score = {
                item: 0.15 / len(strength)
                + 0.85 * sum(score[a] * count / strength[a] for a, count in partners)
                for item, partners in self.partners.items()
            }
        return [
            (item, len(self.partners[item]), strength[item], score[item])
            for item in score
        ]

    def validate_lookups(self):
        for lookup in self.requests("ingredient_lookups"):
            text = lookup["ingredient"]
            limit = 10 if lookup["result_limit"] is None else lookup["result_limit"]
            invalid_field = (
                "ingredient"
                if not text
                else None if 1 <= limit <= 50 else "result_limit"
            )
            yield lookup["query_id"], text, limit, invalid_field

    def filter_pairs_by_key(self):
        requested_keys = {key(lookup["ingredient"]) for lookup in self.valid_lookups}
        return [
            pair for pair in self.cooccurrence_counts() if pair[0] in requested_keys
        ]

    def ingredient_cooccurrence(self):
        for query_id, text, limit, invalid_field in self.validate_lookups():
            if invalid_field:
                yield query_id, None, [], "ValidationError", None
            elif key(text) in self.partners:
                yield query_id, key(text), self.partners[key(text)][:limit], None, None
            else:
                yield query_id, None, [], "IngredientNotFoundError", f"No co-occurrences found for ingredient: '{text}'"

    def top_partners(self):
        for query_id, item, partners, *_ in self.ingredient_cooccurrence():
            yield from (
                (query_id, rank, item, *partner)
                for rank, partner in enumerate(partners, 1)
            )

    stream_ingredient_lookups = top_partners

    def nest_results(self):
        for item, partners in self.partners.items():
            entries = [
                {"ingredient": partner, "count": count}
                for partner, count in partners[:10]
            ]
            yield item, json.dumps(
                {"ingredient": item, "cooccurrence": entries}, separators=(",", ":")
            )

    def unknown_lookups(self):
        for item, lookups in group(
            (key(lookup["ingredient"]) or "", lookup) for lookup in self.valid_lookups
        ).items():
            if item not in self.partners:
                reason = (
                    "no_key"
                    if not item
                    else "alone" if item in self.key_counts else "unseen"
                )
                times = [lookup["requested_at"] for lookup in lookups]
                yield item, reason, len(lookups), min(times), max(times), min(
                    lookup["ingredient"] for lookup in lookups
                )

    def suggest_lookup_corrections(self):
        for item, reason, *_ in self.unknown_lookups():
            if reason == "unseen":
                candidates = (
                    (
                        levenshtein_distance(item, other, 2),
                        -self.key_counts[other],
                        other,
                    )
                    for other in self.partners
                )
                distance, _, other = min(
                    (candidate for candidate in candidates if candidate[0] <= 2),
                    default=[None] * 3,
                )
                yield item, other, distance

    def stream_lookup_demand(self):
        hourly_counts = Counter(
            (
                lookup["requested_at"].replace(minute=0, second=0, microsecond=0),
                key(lookup["ingredient"]) or "",
            )
            for lookup in self.valid_lookups
        )
        return [
            (hour, item, count, item in self.partners)
            for (hour, item), count in hourly_counts.items()
        ]

    def same_ingredient_groups(self):
        groups = group(
            (frozenset(items), recipe_id)
            for recipe_id, items in self.key_sets.items()
            if items
        )
        return [
            (recipe_id, min(ids), len(ids), len(items))
            for items, ids in groups.items()
            if ids[1:]
            for recipe_id in ids
        ]

    def ingredient_set_matches(self):
        for recipe_id, a in self.key_sets.items():
            candidates = (
                (other, len(a & b), len(a | b))
                for other, b in self.key_sets.items()
                if not a.isdisjoint(b)
            )
            matches = [
                (-overlap / union_size, other, overlap)
                for other, overlap, union_size in candidates
                if other != recipe_id and 5 * overlap >= 3 * union_size
            ]
            yield from (
                (recipe_id, rank, other, overlap, -score)
                for rank, (score, other, overlap) in first(matches, 5)
            )

    def upload_containment_counts(self):
        stored = [items for items in self.key_sets.values() if items]
        for query_id, keys in self.upload_sets.items():
            if keys:
                yield query_id, len(keys), stored.count(keys), sum(
                    s < keys for s in stored
                ), sum(s > keys for s in stored)
