"""Tests that increments avoid shuffling the stored table and are summed on read. All test data is synthetic."""

import pytest

from mirepoix.operators import skew
from mirepoix.plans.recipe_store import PAIRS
from mirepoix.sources import store as store_module
from mirepoix.streaming.recipes import maintain_pair_counts
from tests.compare import assert_same_rows
from tests.measuring import measured
from tests.test_store import make_df


def test_increment_does_not_shuffle_stored_table(spark, store, monkeypatch):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 0)
    with store.transaction() as txn:
        txn.replace(
            "stock",
            spark.range(20_000).selectExpr("string(id) AS name", "id AS amount"),
        )
        with measured(spark) as metrics:
            txn.increment(
                "stock", make_df(spark, ("7", 1), ("oil", 2)), ["name"], "amount"
            )
    assert metrics["shuffleWriteRecords"] < 1_000
    assert_same_rows(
        store.read("stock").filter("name IN ('7', '8', 'oil')"),
        [("7", 8), ("8", 8), ("oil", 2)],
    )


@pytest.mark.parametrize(
    ("parts_per_tier", "steps"), [(2, "++=++=++"), (3, "=++=+++++"), (8, "=++=+")]
)
def test_interleaved_increments_and_upserts_survive_compaction(
    spark, store, monkeypatch, parts_per_tier, steps
):
    monkeypatch.setattr(store_module, "PARTS_PER_TIER", parts_per_tier)
    expected = {}
    for step, operation in enumerate(steps, 1):
        updates = {"salt": step, f"item {step % 3}": 10 * step}
        with store.transaction() as txn:
            if operation == "+":
                txn.increment(
                    "stock",
                    make_df(spark, *updates.items()),
                    ["name"],
                    "amount",
                    report=False,
                )
                expected |= {
                    name: expected.get(name, 0) + amount
                    for name, amount in updates.items()
                }
            else:
                txn.upsert("stock", make_df(spark, *updates.items()), ["name"])
                expected |= updates
        assert_same_rows(store.read("stock"), expected.items())


def test_nulls_and_duplicate_stored_rows_are_not_summed(spark, store):
    with store.transaction() as txn:
        txn.replace(
            "stock",
            make_df(
                spark,
                ("salt", 4),
                ("salt", 4),
                ("rice", None),
                ("tea", None),
                (None, 5),
            ),
        )
        txn.increment(
            "stock",
            make_df(spark, ("salt", 1), ("rice", 2), ("oil", 3)),
            ["name"],
            "amount",
        )
        assert_same_rows(
            txn.read("stock"),
            [("salt", 5), ("rice", 2), ("tea", None), ("oil", 3), (None, 5)],
        )
        txn.increment(
            "stock",
            make_df(spark, ("salt", 1), ("oil", None), (None, 2)),
            ["name"],
            "amount",
        )
    with store.transaction() as txn:
        txn.increment("stock", make_df(spark), ["name"], "amount")
    assert store.version() == 1
    assert_same_rows(
        store.read("stock"),
        [("salt", 6), ("rice", 2), ("tea", None), ("oil", None), (None, 2)],
    )


def test_increment_writes_deltas_instead_of_totals(spark, store):
    with store.transaction() as txn:
        txn.replace("stock", spark.sql("SELECT 'salt' AS name, 4L AS amount"))
        txn.increment(
            "stock",
            spark.sql("SELECT 'salt' AS name, 1L AS amount"),
            ["name"],
            "amount",
        )
    part_path = txn.tables["stock"]["parts"][-1]["path"]
    assert_same_rows(spark.read.parquet(f"{store.root}/{part_path}"), [("salt", 1)])
