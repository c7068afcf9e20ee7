"""Reference TF-IDF duplicate detection that scores every query against every document."""

from __future__ import annotations

import math
from collections import Counter
from functools import cached_property

import numpy as np

from tests.naive.basics import first, group, count_pairs, tokens
from tests.naive.pairings import Pairings
from tests.naive.recipes import group_by_id, header, get_ingredient_lines


def build_recipe_texts(records: list[dict]) -> dict[str, str]:
    return {
        recipe: " ".join([header(copies[0])[1], *get_ingredient_lines(*copies)])
        for recipe, copies in group_by_id(records).items()
    }


class Corpus:
    def __init__(self, texts: dict) -> None:
        self.counts = {doc_id: Counter(tokens(text)) for doc_id, text in texts.items()}
        self.df = Counter(token for counts in self.counts.values() for token in counts)
        self.vectors = {
            doc_id: self.unit(counts) for doc_id, counts in self.counts.items()
        }

    def idf(self, token: str) -> float:
        return 1 + math.log1p(len(self.counts)) - math.log1p(self.df[token])

    def norm(self, counts: Counter) -> float:
        return math.hypot(*(count * self.idf(token) for token, count in counts.items()))

    def unit(self, counts: Counter) -> dict[str, float]:
        norm = self.norm(counts)
        return {
            token: count * self.idf(token) / norm for token, count in counts.items()
        }


def compute_cosine_scores(
    queries: dict, documents: dict, min_score: float = 0.0
) -> dict[object, dict]:
    """Return each query vector's cosine similarity to the documents, rounded to four decimal places.

    Only documents that share a token with the query and score at least ``min_score`` are included.
    """
    doc_ids = list(documents)
    postings = group(
        (token, (i, weight))
        for i, doc_id in enumerate(doc_ids)
        for token, weight in documents[doc_id].items()
    )
    posting_arrays = {
        token: tuple(map(np.array, zip(*entries)))
        for token, entries in postings.items()
    }
    scores = {}
    for query, vector in queries.items():
        dot_products = np.zeros(len(doc_ids))
        for token in vector.keys() & posting_arrays.keys():
            dot_products[posting_arrays[token][0]] += (
                vector[token] * posting_arrays[token][1]
            )
        candidates = {
            doc_ids[i]: round(float(dot_products[i]), 4)
            for i in np.flatnonzero(dot_products > max(0, min_score - 0.001))
        }
        scores[query] = {
            doc_id: score for doc_id, score in candidates.items() if score >= min_score
        }
    return scores


class Duplicates(Pairings):
    @cached_property
    def corpus(self) -> Corpus:
        return Corpus(build_recipe_texts(self.records))

    @cached_property
    def upload_counts(self) -> dict[int, Counter]:
        return {
            query: Counter(tokens(" ".join([name, *items])))
            for query, name, items in self.project_uploads()
        }

    @cached_property
    def upload_vectors(self) -> dict[int, dict]:
        return {
            query: self.corpus.unit(counts)
            for query, counts in self.upload_counts.items()
        }

    @cached_property
    def upload_scores(self) -> dict[int, dict]:
        return compute_cosine_scores(self.upload_vectors, self.corpus.vectors)

    @cached_property
    def links(self) -> dict[str, dict]:
        return compute_cosine_scores(self.corpus.vectors, self.corpus.vectors, 0.8)

    @cached_property
    def usable_reviews(self) -> list[dict]:
        labelled_reviews = [
            review
            for review in self.table("duplicate_reviews")
            if review["is_duplicate"] is not None
        ]
        return [
            review
            for review in labelled_reviews
            if review["query_id"] in self.upload_counts
            and review["recipe_id"] in self.recipes
        ]

    @cached_property
    def judged_pairs(self) -> set[tuple]:
        return {
            (review["query_id"], review["recipe_id"]) for review in self.usable_reviews
        }

    def shared(self, query: int, recipe: str) -> list[tuple]:
        upload_vector = self.upload_vectors[query]
        recipe_vector = self.corpus.vectors[recipe]
        return [
            (token, upload_vector[token], recipe_vector[token])
            for token in upload_vector.keys() & recipe_vector.keys()
        ]

    def build_document_text(self):
        return build_recipe_texts(self.records).items()

    def tokenize_documents(self):
        return [
            (recipe, tokens(text), len(tokens(text)))
            for recipe, text in self.build_document_text()
        ]

    def term_frequency(self):
        return [
            (r, token, n, n / counts.total())
            for r, counts in self.corpus.counts.items()
            for token, n in counts.items()
        ]

    def smoothed_idf(self):
        return [
            (token, doc_freq, len(self.recipes), self.corpus.idf(token))
            for token, doc_freq in self.corpus.df.items()
        ]

    def document_frequency(self):
        return [row[:-1] for row in self.smoothed_idf()]

    def idf_lookup(self):
        return [
            (q, t, self.corpus.df[t], self.corpus.idf(t))
            for q, counts in self.upload_counts.items()
            for t in counts
        ]

    def tfidf_weights(self):
        return [
            (recipe, token, tf * self.corpus.idf(token))
            for recipe, token, _, tf in self.term_frequency()
        ]

    def vector_norms(self):
        return [
            (r, self.corpus.norm(counts) / counts.total())
            for r, counts in self.corpus.counts.items()
            if counts
        ]

    def build_inverted_index(self):
        return [
            (t, r, n, tf * self.corpus.idf(t), self.corpus.vectors[r][t])
            for r, t, n, tf in self.term_frequency()
        ]

    def update_inverted_index(self):
        updated_corpus = Corpus(build_recipe_texts(self.records + self.delivered))
        weights = group(
            entry
            for vector in updated_corpus.vectors.values()
            for entry in vector.items()
        )
        return [
            (
                token,
                self.corpus.df[token],
                doc_freq,
                updated_corpus.idf(token),
                sum(weights[token]),
            )
            for token, doc_freq in updated_corpus.df.items()
        ]

    def find_duplicates_comma_joined(self):
        fragments = group(
            (recipe, fragment) for recipe, _, fragment, _ in self.split_zip_lines()
        )
        fragment_corpus = Corpus(
            {
                recipe: " ".join([title, *fragments.get(recipe, [])])
                for recipe, title in self.titles.items()
            }
        )
        upload_vectors = {
            query: fragment_corpus.unit(counts)
            for query, counts in self.upload_counts.items()
        }
        return self.best_matches(
            compute_cosine_scores(upload_vectors, fragment_corpus.vectors), 5
        )

    def reindex_store(self):
        legacy_lines = group(
            (line["recipe_id"], line["raw_text"]) for line in self.table("legacy_lines")
        )
        corpus = Corpus(
            {
                r: " ".join([text, *legacy_lines.get(r, [])])
                for r, text in build_recipe_texts(self.records).items()
            }
        )
        upload_vectors = {
            query: corpus.unit(counts) for query, counts in self.upload_counts.items()
        }
        match_scores = group(
            (row[2], row[4])
            for row in self.best_matches(
                compute_cosine_scores(upload_vectors, corpus.vectors), 5
            )
        )
        for recipe in self.recipes.keys() | legacy_lines.keys():
            lines = get_ingredient_lines(
                *self.recipes.get(recipe, [])
            ) + legacy_lines.get(recipe, [])
            scores = match_scores.get(recipe, [])
            counts = len(lines), len(corpus.counts.get(recipe, ())), len(scores)
            yield recipe, recipe not in self.recipes, *counts, max(scores, default=None)

    def find_duplicates(self, k: int = 5):
        return self.best_matches(self.upload_scores, k)

    def best_matches(self, upload_scores: dict, k: int):
        for query, scores in upload_scores.items():
            ranked = first(
                (
                    (-score, self.titles[recipe], recipe)
                    for recipe, score in scores.items()
                ),
                k,
            )
            yield from (
                (query, rank, recipe, title, -score)
                for rank, (score, title, recipe) in ranked
            )

    stream_upload_duplicates = find_duplicates

    def top_duplicates(self):
        return self.find_duplicates()

    def duplicate_responses(self):
        matches_by_query = group(
            (query, match) for query, _, _, *match in self.find_duplicates()
        )
        for query in (upload["query_id"] for upload in self.requests("recipe_uploads")):
            yield query, (
                None if query in self.upload_counts else "ValidationError"
            ), matches_by_query.get(query, [])

    def search_inverted_index(self):
        return [
            (*match, len(self.shared(match[0], match[2])))
            for match in self.find_duplicates()
        ]

    def explain_duplicate_matches(self):
        return [
            (q, token, r, a, b, a * b)
            for q, _, r, *_ in self.find_duplicates(1)
            for token, a, b in self.shared(q, r)
        ]

    def upload_batch_duplicates(self):
        sort_keys = {
            upload["query_id"]: (upload["uploaded_at"], upload["query_id"])
            for upload in self.table("recipe_uploads")
        }
        for query, scores in compute_cosine_scores(
            self.upload_vectors, self.upload_vectors, 0.8
        ).items():
            earlier_matches = [
                (-score, *sort_keys[other])
                for other, score in scores.items()
                if sort_keys[other] < sort_keys[query]
            ]
            yield from (
                (query, other, -score)
                for _, (score, _, other) in first(earlier_matches, 1)
            )

    def similarity_join(self):
        return [
            (*pair, *entry)
            for pair in self.judged_pairs
            for entry in self.shared(*pair)
        ]

    def dot_products(self):
        for query, recipe in self.judged_pairs:
            upload_counts = self.upload_counts[query]
            recipe_counts = self.corpus.counts[recipe]
            norm_product = (
                self.corpus.norm(upload_counts)
                * self.corpus.norm(recipe_counts)
                / (upload_counts.total() * recipe_counts.total() or 1)
            )
            yield query, recipe, norm_product * sum(
                a * b for _, a, b in self.shared(query, recipe)
            )

    def cosine_scores(self):
        return [
            (query, recipe, self.upload_scores[query].get(recipe, 0.0))
            for query, recipe in self.judged_pairs
        ]

    def filter_positive_scores(self):
        return [
            (query, recipe, score)
            for query, recipe, score in self.cosine_scores()
            if self.shared(query, recipe)
        ]

    def calibrate_duplicate_threshold(self):
        labelled_scores = [
            (
                self.upload_scores[r["query_id"]].get(r["recipe_id"], 0),
                r["is_duplicate"],
            )
            for r in self.usable_reviews
        ]
        for threshold_pct in range(5, 101, 5):
            confusion_matrix = Counter(
                (score >= threshold_pct / 100, label)
                for score, label in labelled_scores
            )
            tp, fp, fn = (
                confusion_matrix[True, True],
                confusion_matrix[True, False],
                confusion_matrix[False, True],
            )
            precision_recall = [
                tp / (tp + errors) if tp + errors else None for errors in (fp, fn)
            ]
            yield threshold_pct, tp, fp, fn, confusion_matrix[
                False, False
            ], *precision_recall

    def corpus_duplicates(self):
        for recipe, scores in self.links.items():
            candidates = (
                (-score, self.titles[other], other)
                for other, score in scores.items()
                if other != recipe
            )
            yield from (
                (recipe, rank, other, -score)
                for rank, (score, _, other) in first(candidates, 5)
            )

    def document_duplicates(self):
        vectors = Corpus(
            {row["doc_id"]: row["text"] or "" for row in self.table("documents")}
        ).vectors
        for doc_id, scores in compute_cosine_scores(vectors, vectors, 0.8).items():
            candidates = (
                (-score, other) for other, score in scores.items() if other != doc_id
            )
            yield from (
                (doc_id, rank, other, -score)
                for rank, (score, other) in first(candidates, 5)
            )

    def duplicate_clusters(self):
        cluster_ids = {}
        for recipe in self.recipes:
            stack = [recipe]
            while stack:
                if (member := stack.pop()) not in cluster_ids:
                    cluster_ids[member] = recipe
                    stack.extend(self.links[member])
        cluster_sizes = Counter(cluster_ids.values())
        return [
            (recipe, cluster_id, cluster_sizes[cluster_id], recipe == cluster_id)
            for recipe, cluster_id in cluster_ids.items()
        ]

    def deduplicated_cooccurrence(self):
        deduplicated_counts = count_pairs(
            self.key_sets[recipe]
            for recipe, *_, is_canonical in self.duplicate_clusters()
            if is_canonical
        )
        return [
            (*pair, count, deduplicated_counts[pair])
            for pair, count in self.pairs.items()
        ]
