"""Tiled top-k search of a query set against all rows, one bounded query block and index shard at a time.

Rows are shuffled once into shards, and each shard's index is built and materialised in the same step. Each query block
is broadcast to the materialised shards, so a search shuffles only its queries (once) and its results.

Shards are searched in waves of increasing size. Each query's current k-th best score is passed to the next wave as a
threshold, so shards can prune more candidates and return only better results. The number of results to merge therefore
grows logarithmically rather than linearly with the number of shards.
"""

from __future__ import annotations

import io
import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, forall

from mirepoix.llm.arrays import numbers, concat_ranges, run_offsets
from mirepoix.operators.ranking import top_k
from mirepoix.operators.skew import hash_bucket
from mirepoix.scratch import materialize, scratch_path
from mirepoix.session import run_concurrently

# Target number of vector components per index shard and per query block.
COMPONENTS_PER_SHARD = 1 << 20
COMPONENTS_PER_BLOCK = 1 << 20
# Maximum factor by which each wave increases the number of shards searched.
WAVE_GROWTH = 8
# Number of query blocks searched concurrently, to use the cores that the small early waves leave idle.
BLOCKS_AT_ONCE = 4

Arrays = dict[str, np.ndarray]
SearchFn = Callable[
    [pa.Table, list[Arrays]], Iterable[tuple[np.ndarray, np.ndarray, np.ndarray]]
]


def filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Return ``vec_id`` and ``embedding`` (as doubles) for rows with a non-null id and only finite components.

    Valid rows are deduplicated by id, keeping the smallest vector.
    """
    embedding = col("embedding").cast("array<double>")
    is_finite = forall(
        embedding, lambda value: value.isNotNull() & (F.abs(value) < math.inf)
    )
    valid_df = df.filter(col("vec_id").isNotNull() & is_finite)
    return valid_df.groupBy(col("vec_id").cast("bigint").alias("vec_id")).agg(
        F.min(embedding).alias("embedding")
    )


def top_k_per_query(
    queries: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each query's top ``k`` scores, ordered by query, descending score, then ascending id."""
    order = np.lexsort((ids, -scores, queries))
    return order[concat_ranges(0, np.diff(run_offsets(queries[order]))) < k]


@dataclass(frozen=True)
class IndexShards:
    """Materialised shard indexes, grouped by wave. Each row holds a ``shard`` id and part of its ``arrays``."""

    waves: list[DataFrame]

    @classmethod
    def build(
        cls,
        df: DataFrame,
        num_components: int,
        build_index: Callable[[pa.Table], Iterable[Arrays]],
    ) -> IndexShards:
        """Shard ``df`` and materialise the output of ``build_index``, which receives each shard sorted by ``vec_id``.

        ``df`` must already be materialised. Rows are hash-partitioned by id, so duplicate vectors do not cause skew.
        """
        num_cores = df.sparkSession.sparkContext.defaultParallelism
        num_shards = max(
            math.ceil(num_components / COMPONENTS_PER_SHARD),
            min(num_cores, WAVE_GROWTH),
        )
        df = df.withColumn("shard", hash_bucket("vec_id", num_shards))

        def index_shard(shard: pa.Table) -> pa.Table:
            parts = list(map(_serialize_arrays, build_index(shard.sort_by("vec_id"))))
            return pa.table(
                {"shard": pa.repeat(shard["shard"][0], len(parts)), "arrays": parts}
            )

        def materialize_wave(wave: range) -> DataFrame:
            wave_df = df.filter(
                col("shard").between(wave[0], wave[-1])
            ).repartitionById(len(wave), "shard")
            return materialize(
                wave_df.groupBy("shard").applyInArrow(
                    index_shard, "shard int, arrays binary"
                )
            )

        return cls(list(map(materialize_wave, _iter_wave_ranges(num_shards))))

    def search(
        self,
        queries: DataFrame,
        num_components: int,
        search_fn: SearchFn,
        score: str,
        k: int,
    ) -> DataFrame:
        """Run materialised ``queries`` against every shard and merge the results into one ranking per query.

        ``search_fn`` receives a query block sorted by ``vec_id`` and one shard's index arrays. It yields query ids, row
        ids and scores of the SQL type ``score``, at most ``k`` per query. It may omit scores below a query's
        ``floor`` threshold, which is null until the query has ``k`` results.
        """
        if k < 1:
            raise ValueError("At least one result must be asked for.")
        spark = queries.sparkSession
        num_blocks = max(1, math.ceil(num_components / COMPONENTS_PER_BLOCK))
        folder = scratch_path(spark, "search")
        bucketed_df = queries.withColumn("block", hash_bucket("vec_id", num_blocks))
        bucketed_df.repartitionById(num_blocks, "block").write.partitionBy(
            "block"
        ).parquet(f"{folder}/queries")
        blocks_df = spark.read.schema(bucketed_df.schema).parquet(f"{folder}/queries")

        def process_block(block_id: int) -> None:
            top_k_df = self._search_block(
                blocks_df.filter(col("block") == block_id).drop("block"),
                search_fn,
                score,
                k,
            )
            top_k_df.write.parquet(f"{folder}/results/block={block_id}")

        for block_ids in batched(range(num_blocks), BLOCKS_AT_ONCE):
            run_concurrently(
                spark, *(partial(process_block, block_id) for block_id in block_ids)
            )
        reader = spark.read.schema(
            f"query_id bigint, rank int, vec_id bigint, score {score}"
        )
        return reader.parquet(f"{folder}/results").drop("block")

    def _search_block(
        self, block: DataFrame, search_fn: SearchFn, score: str, k: int
    ) -> DataFrame:
        top_k_df = None
        queries = block.selectExpr("*", f"{score}(null) floor", "bigint(null) floor_id")
        for wave in self.waves:
            top_k_df = _search_wave(wave, queries, top_k_df, search_fn, k)
            thresholds_df = (
                top_k_df.filter(col("rank") == k)
                .drop("rank")
                .toDF("vec_id", "floor_id", "floor")
            )
            queries = block.join(thresholds_df, "vec_id", "left")
        return top_k_df


def _serialize_arrays(arrays: Arrays) -> bytes:
    buffer = io.BytesIO()
    np.savez(buffer, **arrays)
    return buffer.getvalue()


def _search_wave(
    wave: DataFrame,
    queries: DataFrame,
    top_k_df: DataFrame | None,
    search_fn: SearchFn,
    k: int,
) -> DataFrame:
    """Search one wave of shards, merge its candidates into the block's current top k, and materialise the result."""
    block = wave.sparkSession.sparkContext.broadcast(
        queries.toArrow().sort_by("vec_id")
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            {
                "query_id": pa.int64(),
                "vec_id": pa.int64(),
                "score": block.value["floor"].type,
            }
        )
        index_rows = (
            row
            for batch in batches
            for row in zip(batch["shard"].to_pylist(), batch["arrays"])
        )
        for _, shard_rows in groupby(index_rows, itemgetter(0)):
            parts = [
                dict(np.load(io.BytesIO(arrays.as_py()))) for _, arrays in shard_rows
            ]
            for candidates in search_fn(block.value, parts):
                yield from _filter_top_k_candidates(
                    pa.table(list(candidates), schema=schema), block.value
                ).to_batches()

    candidates_df = wave.mapInArrow(
        search_partition,
        f"query_id bigint, vec_id bigint, score {dict(queries.dtypes)['floor']}",
    )
    try:
        return materialize(
            _rank_results(
                (
                    candidates_df
                    if top_k_df is None
                    else candidates_df.unionByName(top_k_df.drop("rank"))
                ),
                k,
            )
        )
    finally:
        block.destroy()


def _iter_wave_ranges(num_shards: int) -> Iterator[range]:
    wave_start = math.ceil(num_shards / WAVE_GROWTH) if num_shards > WAVE_GROWTH else 0
    if wave_start:
        yield from _iter_wave_ranges(wave_start)
    yield range(wave_start, num_shards)


def _filter_top_k_candidates(found: pa.Table, block: pa.Table) -> pa.Table:
    """Keep the candidates that outrank their query's current k-th best result."""
    query_indices = np.searchsorted(
        numbers(block["vec_id"]), numbers(found["query_id"])
    )
    threshold, threshold_id = (
        block[name].take(query_indices) for name in ("floor", "floor_id")
    )
    wins_tie = pc.and_(
        pc.equal(found["score"], threshold), pc.less(found["vec_id"], threshold_id)
    )
    return found.filter(
        pc.or_(pc.greater(found["score"], threshold), wins_tie).fill_null(True)
    )


def _rank_results(found: DataFrame, k: int) -> DataFrame:
    ranked_df = top_k(found, "query_id", [desc("score"), "vec_id"], k, "rank")
    return ranked_df.select("query_id", "rank", "vec_id", "score")
