"""Test atomic commits, upserts and compaction in the versioned store."""

import pytest

from mirepoix.cli import main
from mirepoix.sources import store as store_module
from tests.compare import rows


def make_df(spark, *records):
    return spark.createDataFrame(list(records), "name string, amount bigint")


@pytest.mark.parametrize(("limit", "most_rows_read"), [(500, 50_000), (1, 200_000)])
def test_key_pushdown_limits_rows_scanned(
    spark, store, monkeypatch, limit, most_rows_read
):
    monkeypatch.setattr(store_module, "MAX_PUSHED_KEYS", limit)
    with store.transaction() as txn:
        txn.replace(
            "stock",
            spark.range(200_000).selectExpr(
                'printf("it\'s %06d", id) AS name', "id AS amount"
            ),
        )
    keys_df = make_df(
        spark, ("it's 000007", 0), ("it's 000008", 0), ("crème", 0), (None, 0)
    ).select("name")
    matched_df = txn.read("stock", matching=keys_df.hint("broadcast"))
    assert rows(matched_df) == [("it's 000007", 7), ("it's 000008", 8)]
    scan = (
        matched_df._jdf.queryExecution()
        .executedPlan()
        .finalPhysicalPlan()
        .collectLeaves()
        .head()
    )
    assert (
        2 <= scan.metrics().apply("numOutputRows").value() <= most_rows_read
        and "parquet" in scan.nodeName()
    )
    assert rows(txn.read("stock", matching=keys_df.filter("name IS NULL"))) == []


def test_failed_transaction_is_rolled_back(spark, store):
    with store.transaction() as txn:
        txn.replace("stock", make_df(spark, ("salt", 1)))
    with pytest.raises(ZeroDivisionError), store.transaction() as txn:
        txn.replace("stock", make_df(spark, ("rice", 2)))
        txn.replace("orders", make_df(spark, ("rice", 1 // 0)))
    assert store.version() == 1
    assert rows(store.read("stock")) == [("salt", 1)]
    with pytest.raises(LookupError):
        store.read("orders")


def test_compaction_preserves_upserts_and_old_snapshots(spark, store, monkeypatch):
    monkeypatch.setattr(store_module, "PARTS_PER_TIER", 2)
    for step in range(7):
        with store.transaction() as txn:
            txn.upsert(
                "stock",
                make_df(spark, ("salt", step or None), (f"item {step % 3}", step)),
                ["name"],
            )
    assert store.version() == 7
    assert len(store.snapshot().tables["stock"]["parts"]) == 3
    assert rows(store.read("stock")) == [
        ("item 0", 6),
        ("item 1", 4),
        ("item 2", 5),
        ("salt", 6),
    ]
    assert rows(store.snapshot(1).read("stock")) == [("item 0", 0), ("salt", None)]
    assert rows(
        store.snapshot().read(
            "stock", matching=make_df(spark, ("salt", 0)).select("name")
        )
    ) == [("salt", 6)]


def test_increment_adds_to_stored_counts(spark, store):
    with store.transaction() as txn:
        txn.increment(
            "stock", make_df(spark, ("salt", 1), ("rice", 5)), ["name"], "amount"
        )
        updated_df = txn.increment(
            "stock", make_df(spark, ("salt", 2), ("oil", 3)), ["name"], "amount"
        )
    assert rows(updated_df) == [("oil", 3, 0), ("salt", 3, 1)]
    assert rows(store.read("stock")) == [("oil", 3), ("rice", 5), ("salt", 3)]


def test_empty_append_to_existing_table_does_not_create_version(spark, store):
    for _ in range(2):
        with store.transaction() as txn:
            txn.append("stock", make_df(spark))
    assert (store.version(), rows(store.read("stock"))) == (1, [])


def test_concurrent_write_conflict_fails_second_commit(spark, store):
    with pytest.raises(FileExistsError), store.transaction() as slow_txn:
        slow_txn.replace("stock", make_df(spark, ("slow", 1)))
        with store.transaction() as fast_txn:
            fast_txn.replace("stock", make_df(spark, ("quick", 1)))
    assert rows(store.read("stock")) == [("quick", 1)]


def test_superseded_parts_exclude_uncommitted_and_current_parts(spark, store, capsys):
    for amount in (1, 2):
        with store.transaction() as txn:
            txn.replace("stock", make_df(spark, ("salt", amount)))
            assert store.superseded_parts() == []
    main(["superseded", store.root])
    assert capsys.readouterr().out.split() == [
        f"{store.root}/{store.snapshot(1).tables['stock']['parts'][0]['path']}"
    ]
