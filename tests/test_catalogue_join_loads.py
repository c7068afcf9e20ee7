"""Tests for load balancing of cells across catalogue self-join tasks. All test data is synthetic."""

from pyspark.sql import functions as F
from pyspark.sql.functions import count, size

from mirepoix.similarity import self_join


def place(spark, monkeypatch, num_cells, vectors_per_cell):
    """Assign synthetic cells to tasks. Each vector costs 33 entries, so a part holds 10 vectors and a task 40."""
    monkeypatch.setattr(self_join, "ENTRIES_PER_PART", 330)
    monkeypatch.setattr(self_join, "ENTRIES_PER_TASK", 1_320)
    terms_expr = f"array(xxhash64(id % {num_cells})) AS terms"
    columns = (
        "id",
        "0 AS tie",
        "1D AS mass",
        terms_expr,
        "array(1D) AS weights",
        "1 AS leading",
    )
    return self_join._assign_to_tasks(
        spark.range(num_cells * vectors_per_cell).selectExpr(*columns)
    )


def test_task_load_exceeds_target_by_at_most_one_cell(spark, monkeypatch):
    task_counts_df = place(spark, monkeypatch, 320, 10).groupBy("task").count()
    total_rows, max_task_rows = task_counts_df.agg(
        F.sum("count"), F.max("count")
    ).first()
    assert total_rows == 3_200
    assert max_task_rows <= 50


def test_cells_of_same_term_share_vector_replicas(spark, monkeypatch):
    assigned_df = place(spark, monkeypatch, 160, 12)
    replica_count, visit_count = assigned_df.agg(
        count("*"), F.sum(size("visits"))
    ).first()
    assert visit_count == 2 * 160 * 12
    assert replica_count < 0.8 * visit_count


def test_posting_list_of_200k_vectors_is_not_replicated(spark):
    columns = (
        "id",
        "0 AS tie",
        "1D AS mass",
        "array(7L) AS terms",
        "array(1D) AS weights",
        "1 AS leading",
    )
    assert (
        self_join._assign_to_tasks(spark.range(200_000).selectExpr(*columns)).count()
        == 200_000
    )
