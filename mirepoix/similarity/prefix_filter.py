"""Prefix filtering: assign each vector to the cells (candidate buckets) needed to find all of its matches.

A match must cover a minimum fraction of a vector's mass (squared norm). With terms ordered from rarest to most common,
the first shared term must therefore occur before the remaining mass drops below that minimum, that is, within the
vector's *prefix* (Bayardo, Ma and Srikant, "Scaling Up All Pairs Similarity Search", 2007). With one cell per prefix
term, common words such as "cup" generate no candidate pairs.

In a large corpus, even rare terms produce hot cells. The same bound applies to the second shared term, the third and
so on, so a hot cell is split into one cell per longer *path* (sequence of terms).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    explode,
    get,
    lit,
    reverse,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from mirepoix.operators.skew import prepare_lookup_table_with_metrics
from mirepoix.scratch import materialize
from mirepoix.similarity.blocks import (
    CellLayout,
    compute_cell_sizes,
    estimate_replicated_rows,
    visits,
)

# Cells with at least this many blocks may be split, using paths of up to ``_MAX_PATH_TERMS`` terms.
HOT_CELL_BLOCKS = 16
_MAX_PATH_TERMS = 5


def _prefix_length(required_mass: Column) -> Column:
    """Count the positions in a vector whose suffix mass is at least ``required_mass``."""

    def accumulate(acc: Column, weight: Column) -> Column:
        suffix_mass = acc["mass"] + weight * weight
        return struct(
            suffix_mass.alias("mass"),
            (acc["leading"] + (suffix_mass >= required_mass).cast("int")).alias(
                "leading"
            ),
        )

    initial = struct(lit(0.0).alias("mass"), lit(0).alias("leading"))
    return when(
        required_mass > 0, aggregate(reverse("weights"), initial, accumulate)["leading"]
    ).otherwise(size("weights"))


def add_prefix_length(vectors: DataFrame, min_overlap: Column) -> DataFrame:
    """Add the mass ``needed`` by a match (``min_overlap`` times the total) and the prefix length ``leading``."""
    return vectors.withColumn("needed", min_overlap * col("mass")).withColumn(
        "leading", _prefix_length(col("needed"))
    )


def _extend_paths(paths: DataFrame, stop: Column) -> DataFrame:
    """Extend each path with every term after ``last`` and before ``stop``, or with a terminator past the end."""
    last_position = col("last")
    weight = get("weights", col("last"))
    return (
        paths.withColumn("stop", stop)
        .withColumn(
            "last",
            explode(
                when(
                    last_position + 1 < col("stop"),
                    sequence(last_position + 1, col("stop") - 1),
                )
            ),
        )
        .withColumn("parent", col("cell"))
        .withColumns(
            {
                "cell": xxhash64("cell", get("terms", last_position)),
                "covered": col("covered") + weight * weight,
            }
        )
    )


def _start_paths(vectors: DataFrame) -> DataFrame:
    return _extend_paths(
        vectors.withColumns({"cell": lit(0), "last": lit(-1), "covered": lit(0.0)}),
        col("leading"),
    )


def _extend_or_close_paths(paths: DataFrame) -> DataFrame:
    """Extend each path, and also terminate it if it covers enough mass, since a match may share no further terms."""
    missing_mass = col("needed") - col("covered")
    return _extend_paths(
        paths,
        when(missing_mass > 0, _prefix_length(missing_mass)).otherwise(
            size("weights") + 1
        ),
    )


def build_prefix_cells(vectors: DataFrame) -> CellLayout:
    """Build one cell per prefix term, splitting hot cells as long as that reduces vector replication.

    Near-duplicates also share their later terms, so splitting their cell does not help and it is left intact.
    """
    replicated_rows = estimate_replicated_rows()
    paths = _start_paths(vectors)
    finalized_visits = []
    cells = CellLayout.measure(visits(paths))
    while (
        cells.most_blocks >= HOT_CELL_BLOCKS
        and len(finalized_visits) + 1 < _MAX_PATH_TERMS
    ):
        hot_cells = cells.sizes.filter(col("parts") * col("lanes") >= HOT_CELL_BLOCKS)
        extended_paths = _extend_or_close_paths(
            paths.join(hot_cells, "cell", "left_semi")
        )
        split_costs = (
            compute_cell_sizes(visits(extended_paths, "parent"), "parent")
            .groupBy("parent")
            .agg(F.sum(replicated_rows).alias("copies"))
        )
        worth_splitting = hot_cells.join(
            split_costs, col("cell") == col("parent")
        ).filter(col("copies") < replicated_rows)
        cells_to_split, split_count = prepare_lookup_table_with_metrics(
            worth_splitting.select("cell"), count("*")
        )
        if not split_count:
            break
        finalized_visits.append(cells.visits.join(cells_to_split, "cell", "left_anti"))
        paths = _extend_or_close_paths(paths.join(cells_to_split, "cell", "left_semi"))
        cells = CellLayout.measure(materialize(visits(paths)))
    return (
        CellLayout.measure(
            reduce(DataFrame.unionByName, finalized_visits, cells.visits)
        )
        if finalized_visits
        else cells
    )
