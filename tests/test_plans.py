"""Tests for required and forbidden operators in physical query plans."""

import re

import pytest
from pyspark.sql.functions import lit

from mirepoix.operators import skew
from mirepoix.operators.lookups import answer_lookups, filter_requested_pairs
from mirepoix.plans.recipe_store import PAIRS
from mirepoix.queries import inputs
from mirepoix.scratch import materialize
from mirepoix.session import configure
from tests.catalog import QUERIES


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name", ["normalize_ingredients", "list_recipes_by_title", "filter_capacity"]
)
def test_plan_has_no_python_udf_cross_join_or_single_partition(spark, sample_dir, name):
    plan = get_executed_plan(QUERIES[name](spark, sample_dir))
    assert not re.search(
        "EvalPython|InArrow|CartesianProduct|NestedLoop|SinglePartition", plan
    )


def test_key_normalization_prunes_columns_and_runs_once_per_line(spark, sample_dir):
    plan = get_executed_plan(QUERIES["filter_keyed_lines"](spark, sample_dir))
    assert set(re.findall(r"ReadSchema: (\S+)", plan)) == {
        "struct<record_no:bigint,id:string,ingredients:array<string>>",
    }
    assert plan.count("java_method") == 1


def test_top_partners_limit_is_applied_before_shuffle(spark, sample_dir):
    assert re.search(
        "WindowGroupLimit .* 10, Partial",
        get_executed_plan(QUERIES["top_partners_all"](spark, sample_dir)),
    )


def test_lookup_predicate_is_pushed_down_to_pairs_scan(spark, sample_dir):
    lookups_df = spark.createDataFrame([("salt",)], "ingredient string")
    plan = get_executed_plan(
        filter_requested_pairs(
            inputs.create_pair_store(spark, sample_dir).read(PAIRS), lookups_df
        )
    )
    assert "GreaterThanOrEqual(ingredient_a,salt)" in plan


def test_hot_lookup_key_uses_skew_join_when_answers_are_too_large_to_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 0)
    session = configure(spark.newSession())
    session.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    for config_key in (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    ):
        session.conf.set(f"spark.sql.adaptive.{config_key}", "2k")
    lookups_df = session.range(9_000, numPartitions=6).toDF("query_id")
    lookups_df = lookups_df.withColumns(
        {"ingredient": lit("salt"), "result_limit": lit(1)}
    )
    pairs_df = session.createDataFrame(
        [("salt", "rice", 4)], ["ingredient_a", "ingredient_b", "pair_count"]
    )
    answers_df = answer_lookups(lookups_df, pairs_df)
    assert len(answers_df.collect()) == 9_000
    assert "skew=true" in get_executed_plan(answers_df)


def test_size_estimates_do_not_grow_across_iterations(spark):
    df, size_estimates = spark.range(10), set()
    for _ in range(4):
        df = materialize(df.join(df, "id"))
        size_estimates.add(
            df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        )
    assert len(size_estimates) == 1
