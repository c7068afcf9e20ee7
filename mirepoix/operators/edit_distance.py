"""An exact Levenshtein similarity join, implemented as an equi-join on signatures.

Each string is split into a fixed number of segments. ``d`` edits affect at most ``d`` segments, so two strings within
that distance match once some ``d`` segments are masked. Each choice of masked segments yields one signature. Unlike
character-deletion signatures, their number does not grow with string length. Unlike single-segment signatures, each
covers most of the string, so a common suffix such as "olive oil" does not create a hot join key.
"""

from __future__ import annotations

import json
from itertools import accumulate, combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    from_json,
    inline,
    levenshtein,
    lit,
    substr,
    xxhash64,
)

_SEGMENTS = 10


def _generate_signatures(
    df: DataFrame, column: str, edits: int, growths: tuple[int, ...]
) -> DataFrame:
    """Emit one signature row per combination of masked segments and per-segment length changes (``growths``)."""
    variants = [
        {"masked": masked, "shifts": list(accumulate(length_deltas, initial=0))}
        for masked in combinations(range(_SEGMENTS), edits)
        for length_deltas in product(growths, repeat=edits)
    ]
    variants_array = from_json(
        lit(json.dumps(variants)), "array<struct<masked:array<int>,shifts:array<int>>>"
    )
    text = col(column)
    masked = col("masked")
    shifts = col("shifts")
    length = F.length(text) - shifts[edits]

    def segment_start(segment: Column) -> Column:
        return floor(length * segment / _SEGMENTS).cast("int")

    starts = [
        lit(0),
        *[segment_start(masked[edit] + 1) + shifts[edit + 1] for edit in range(edits)],
    ]
    ends = [
        *[segment_start(masked[edit]) + shifts[edit] for edit in range(edits)],
        F.length(text),
    ]
    unmasked_parts = [
        substr(text, start + 1, end - start) for start, end in zip(starts, ends)
    ]
    return (
        df.repartition(column)
        .select("*", inline(variants_array))
        .select(
            *df.columns, xxhash64(length, masked, *unmasked_parts).alias("signature")
        )
    )


def edit_distance_join(
    left: DataFrame,
    left_text: str,
    right: DataFrame,
    right_text: str,
    max_distance: int,
) -> DataFrame:
    """Join rows whose strings are at most ``max_distance`` edits apart, and add their ``edit_distance``.

    The result may contain duplicate pairs. ``left`` gets more signatures than ``right``, so make it the smaller side.
    """
    distance = levenshtein(left_text, right_text, max_distance)
    # Force a sort-merge join: Spark's size estimate ignores the exploded signatures, so it would broadcast them.
    return (
        _generate_signatures(left, left_text, max_distance, growths=(-1, 0, 1))
        .hint("merge")
        .join(
            _generate_signatures(right, right_text, max_distance, growths=(0,)),
            "signature",
        )
        .withColumn("edit_distance", distance)
        .filter(col("edit_distance") >= 0)
        .drop("signature")
    )
