"""Tests that fragments are paired with keys without a per-line shuffle, at any recipe length. All data is synthetic."""

from mirepoix.operators import recipes
from tests.compare import assert_same_rows
from tests.measuring import measured

LINES_SCHEMA = "recipe_id string, pos int, raw_text string, normalized_key string"
SAMPLE_LINES = [
    ("butter, cold", "butter"),
    ("cream", "cream"),
    ("2 cups", None),
    (",salt,,", "salt"),
    ("", None),
]


def run_round_trip(spark, line_counts):
    """Return (actual, expected) rows for recipes with the given line counts.

    The expected rows come from joining and splitting the lines, then pairing them with their keys, in plain Python.
    """
    lines, expected = [], []
    for i, line_count in enumerate(line_counts):
        recipe_lines = [
            SAMPLE_LINES[(i + pos) % len(SAMPLE_LINES)] for pos in range(line_count)
        ]
        lines += [(f"r{i}", pos, *line) for pos, line in enumerate(recipe_lines)][::-1]
        pairs = zip(
            ",".join(text for text, _ in recipe_lines).split(","),
            [key for _, key in recipe_lines if key],
        )
        expected += [
            (f"r{i}", slot, *pair) for slot, pair in enumerate(pairs) if pair[0]
        ]
    return (
        recipes.emulate_comma_joined_lines(
            spark.createDataFrame(lines, LINES_SCHEMA)
        ).collect(),
        expected,
    )


def test_whole_recipes_are_shuffled_once(spark):
    with measured(spark) as metrics:
        assert_same_rows(*run_round_trip(spark, [20] * 200))
    assert metrics["shuffleWriteRecords"] < 2 * 200


def test_slot_numbering_continues_across_sections_of_long_recipe(spark, monkeypatch):
    monkeypatch.setattr(recipes, "_SECTION_BITS", 2)
    assert_same_rows(*run_round_trip(spark, [*range(20), 1, 1, 1, 1, 1]))
