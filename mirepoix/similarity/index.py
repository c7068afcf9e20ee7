"""The TF-IDF index of a corpus, and the duplicate searches that run on it."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field, replace
from functools import cache, cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count_if,
    expr,
    lit,
    min_by,
    octet_length,
)

from mirepoix.operators.skew import (
    broadcast_if_small,
    join_lookup,
    prepare_lookup_table,
    prepare_lookup_table_with_metrics,
    repartition_by_row_count,
)
from mirepoix.scratch import materialize, materialize_with_metrics
from mirepoix.session import run_concurrently
from mirepoix.similarity.kernel import SearchMetrics
from mirepoix.similarity.posting_blocks import PostingBlocks
from mirepoix.similarity.posting_search import ProbeBatch, best_matches
from mirepoix.similarity.search import near_duplicates
from mirepoix.similarity.self_join import find_nearest_neighbors, build_similarity_edges
from mirepoix.similarity.tfidf import (
    IdfModel,
    count_terms,
    explode_term_bags,
    build_term_bags,
    compute_vector_stats,
)
from mirepoix.similarity.vectors import (
    COSINE,
    compute_squared_norms,
    find_oversized_ids,
    pack,
    build_search_vectors,
)

# A recipe with more text than this is not brought to one task.
MAX_BYTES_PER_TASK = 4 << 20


def get_titles_and_sizes(records: DataFrame) -> DataFrame:
    """``recipe_id``, ``title`` and ``text_bytes`` of the recipes of some records."""
    text_bytes = F.sum(octet_length(concat_ws(" ", "title", "ingredients"))).alias(
        "text_bytes"
    )
    return records.groupBy("recipe_id").agg(
        min_by("title", "load_order").alias("title"), text_bytes
    )


def find_oversized_recipes(sized: DataFrame) -> DataFrame:
    """The ``id`` of each recipe that has too many ``text_bytes`` for one task."""
    return prepare_lookup_table(
        sized.filter(col("text_bytes") > MAX_BYTES_PER_TASK).select(
            col("recipe_id").alias("id")
        )
    )


def concat_record_lines(records: DataFrame) -> DataFrame:
    """``recipe_id`` and the lines of each record as one ``raw_text``."""
    with_lines = records.filter(F.size("ingredients") > 0)
    return with_lines.select(
        "recipe_id", concat_ws(" ", "ingredients").alias("raw_text")
    )


def recipe_texts(titles: DataFrame, lines: DataFrame) -> DataFrame:
    """The text of recipes in pieces. Term counts do not depend on order, so these never need to be put together."""
    return (
        titles.select("recipe_id", "title")
        .union(lines.select("recipe_id", "raw_text"))
        .toDF("id", "text")
    )


@dataclass(frozen=True)
class SearchIndex:
    """An idf ``model``, the weighted ``postings`` of a corpus, and the ``id`` and ``tie`` of its ``documents``.

    ``heavy`` finds the ids, if there are any, whose postings must not be brought to one task. Where there are known to
    be none, ``bags`` has each document's term counts in one row.
    """

    model: IdfModel
    postings: DataFrame
    documents: DataFrame
    heavy: Callable[[], DataFrame | None]
    bags: DataFrame | None = field(default=None, kw_only=True)

    @classmethod
    def from_counts(
        cls, counts: DataFrame, documents: DataFrame, size: int | None = None
    ) -> SearchIndex:
        """Index term counts. ``documents`` has the ``id`` and ``tie`` of all ``size`` documents, empty or not."""
        counts = materialize(counts)
        model = IdfModel.fit(counts, documents.count() if size is None else size)
        return cls(
            model,
            model.weigh(counts),
            documents,
            cache(lambda: find_oversized_ids(counts)),
        )

    @classmethod
    def from_records(cls, records: DataFrame) -> SearchIndex:
        """Index the recipes of some records."""
        return cls._from_texts(
            get_titles_and_sizes(records), concat_record_lines(records)
        )

    @classmethod
    def from_recipes(cls, headers: DataFrame, lines: DataFrame) -> SearchIndex:
        """Index recipes by their title and the ``raw_text`` of their lines. Ties go by title.

        A line whose id has no header is left out, and counts towards no document frequency.
        """
        sizes = lines.groupBy("recipe_id").agg(
            F.sum(octet_length("raw_text") + 1).alias("text_bytes")
        )
        owned = lines.join(
            broadcast_if_small(headers.select("recipe_id")), "recipe_id", "left_semi"
        )
        return cls._from_texts(
            headers.select("recipe_id", "title").join(sizes, "recipe_id", "left"), owned
        )

    @classmethod
    def _from_texts(cls, sized: DataFrame, lines: DataFrame) -> SearchIndex:
        too_large = count_if(col("text_bytes") > MAX_BYTES_PER_TASK)
        all_bytes = expr("coalesce(sum(greatest(text_bytes, octet_length(title))), 0)")
        sized, size, any_heavy, text_bytes = materialize_with_metrics(
            sized, F.count("*"), too_large, all_bytes
        )
        texts = recipe_texts(sized, lines)
        documents = sized.drop("text_bytes").toDF("id", "tie")
        if any_heavy:
            heavy = find_oversized_recipes(sized)
            counts = count_terms(texts, heavy, text_bytes=text_bytes)
            return replace(
                SearchIndex.from_counts(counts, documents, size), heavy=lambda: heavy
            )
        return cls._from_light_texts(texts, documents, size, text_bytes)

    @classmethod
    def _from_light_texts(
        cls, texts: DataFrame, documents: DataFrame, size: int, text_bytes: int
    ) -> SearchIndex:
        bags = materialize(build_term_bags(texts, text_bytes))
        model = IdfModel.fit(explode_term_bags(bags), size)
        return cls(
            model,
            model.weigh(explode_term_bags(bags)),
            documents,
            lambda: None,
            bags=bags,
        )

    @cached_property
    def work(self) -> SearchMetrics:
        """What the searches of this index have cost so far."""
        context = self.documents.sparkSession.sparkContext
        return SearchMetrics(context.accumulator(0), context.accumulator(0))

    @cached_property
    def blocks(self) -> PostingBlocks:
        """The postings in blocks, which the first search saves for all later ones."""
        made = self.make_blocks()
        return replace(made, blocks=materialize(made.blocks))

    def make_blocks(self) -> PostingBlocks:
        posting_count = max(self.model.frequencies.total, self.model.size)
        if self.bags is None:
            return PostingBlocks.of(self.postings, self.documents, posting_count)
        return PostingBlocks.of_bags(
            self.bags, self.model, self.documents, posting_count
        )

    def _search_vectors(self) -> DataFrame:
        weighted = self.postings.withColumn(
            "weight", col("term_count") * self.model.idf
        )
        return build_search_vectors(
            weighted, self.documents, self.heavy(), self.model.frequencies.total
        )

    def weigh(self, counts: DataFrame) -> DataFrame:
        """The term counts of some queries, weighted for a search."""
        return self.model.weigh(counts)

    def search(self, entries: DataFrame, k: int, floor: float = 0.0) -> DataFrame:
        """The ``k`` best matches of each weighted query, from ``floor`` up. Unseen terms count only in its mass."""
        probes, blocks = run_concurrently(
            entries.sparkSession, lambda: ProbeBatch.of(entries), lambda: self.blocks
        )
        return best_matches(probes, blocks, k, floor, self.work)

    def posting_counts(self) -> DataFrame:
        """The ``posting_count`` of each ``id`` that has any."""
        return self.postings.groupBy("id").agg(F.count("*").alias("posting_count"))

    def postings_of(self, rows: DataFrame, id_column: str) -> DataFrame:
        """The postings of the documents that some rows name, weighted by count and idf, materialised."""
        named = rows.select(col(id_column).alias("id")).distinct()
        weight = (col("term_count") * self.model.idf).alias("weight")
        postings = self.postings.select("id", "term", "term_count", weight)
        return materialize(
            join_lookup(
                postings, self.model.frequencies.total, named, ["id"], "left_semi"
            )
        )

    def shared_terms(self, entries: DataFrame, pairs: DataFrame) -> DataFrame:
        """A row for each term that a query and a document share, for materialised, distinct ``pairs`` of the two.

        The pairs have ``probe_id`` and ``match_id``. Either side gains its ``weight`` at unit norm and the ``norm`` of
        its TF-IDF vector. More pairs are joined by more tasks and not by larger ones.
        """
        postings = self.postings_of(pairs, "match_id")
        sizes = expr("coalesce(sum(size), 0)")
        probes, asked, probe_count = prepare_lookup_table_with_metrics(
            compute_vector_stats(entries), sizes, F.count("*")
        )
        matches, held = prepare_lookup_table_with_metrics(
            compute_vector_stats(postings), sizes
        )
        count = max(asked, pairs.count() * asked // max(probe_count, 1)) + held

        def side(weighted: DataFrame, totals: DataFrame, role: str) -> DataFrame:
            measures = col("weight") / col("norm"), col("norm") / col("token_count")
            scaled = (
                repartition_by_row_count(weighted, count, "id")
                .join(totals, "id")
                .select("id", "term", *measures)
            )
            return scaled.toDF(f"{role}_id", "term", f"{role}_weight", f"{role}_norm")

        key = ["match_id", "term"]
        asking = repartition_by_row_count(
            pairs.join(side(entries, probes, "probe"), "probe_id"), count, *key
        )
        return asking.join(
            repartition_by_row_count(side(postings, matches, "match"), count, *key), key
        )

    def score(self, entries: DataFrame, pairs: DataFrame) -> DataFrame:
        """Add to such ``pairs`` the ``dot`` product of their TF-IDF vectors and their ``similarity``; 0 if disjoint."""
        pair = ["probe_id", "match_id"]
        product = col("probe_weight") * col("match_weight")
        sums = (
            self.shared_terms(entries, pairs)
            .groupBy(pair)
            .agg(
                F.sum(product * col("probe_norm") * col("match_norm")).alias("dot"),
                COSINE.from_dot(F.sum(product), lit(1), lit(1)).alias("similarity"),
            )
        )
        return pairs.join(sums, pair, "left").fillna(0.0, ["dot", "similarity"])

    def near_duplicates(self, threshold: float, k: int) -> DataFrame:
        """For each document, its ``k`` best matches among the others that reach ``threshold``."""
        return find_nearest_neighbors(self._search_vectors(), k, threshold, self.work)

    def near_duplicate_texts(self, threshold: float, k: int) -> DataFrame:
        """The same for long texts, whose vectors are too costly to send to each of their rare terms' lists."""
        records = self.documents.join(compute_squared_norms(self.postings), "id")
        return near_duplicates(
            pack(self.postings.filter(col("df") > 1), records), threshold, k
        )

    def links(self, threshold: float) -> DataFrame:
        """Enough links to connect all documents whose similarity reaches ``threshold``."""
        return build_similarity_edges(self._search_vectors(), threshold, self.work)


@dataclass(frozen=True)
class InvertedIndex(SearchIndex):
    """An index to search or to store, whose blocks are ``inverted`` straight from its ``texts``. No id may be null.

    It saves no term counts by document, so jobs that go through all ``postings`` are better off with a plain index.
    """

    texts: DataFrame
    inverted: PostingBlocks

    @classmethod
    def _from_light_texts(
        cls, texts: DataFrame, documents: DataFrame, size: int, text_bytes: int
    ) -> SearchIndex:
        inverted, model = PostingBlocks.of_texts(texts, documents, size, text_bytes)
        postings = model.weigh(count_terms(texts, text_bytes=text_bytes))
        return cls(model, postings, documents, lambda: None, texts, inverted)

    def make_blocks(self) -> PostingBlocks:
        return self.inverted

    def postings_of(self, rows: DataFrame, id_column: str) -> DataFrame:
        """Only the texts of the named documents are counted."""
        named = rows.select(col(id_column).alias("id")).distinct()
        chosen = join_lookup(
            self.texts, self.model.frequencies.total, named, ["id"], "left_semi"
        )
        chosen, text_bytes = materialize_with_metrics(
            chosen, expr("coalesce(sum(octet_length(text)), 0)")
        )
        weighted = self.model.weigh(count_terms(chosen, text_bytes=text_bytes))
        return materialize(weighted.select("id", "term", "term_count", "weight"))
