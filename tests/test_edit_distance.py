"""Tests that the edit distance join does not broadcast its signatures."""

from mirepoix.operators.edit_distance import edit_distance_join


def test_signatures_are_not_broadcast_even_for_small_inputs(spark):
    session = spark.newSession()
    typed_df = session.range(50).selectExpr("concat(md5(string(id)), 'xy') AS typed")
    known_df = session.range(80).selectExpr("md5(string(id)) AS known")
    matches_df = edit_distance_join(typed_df, "typed", known_df, "known", 2).distinct()
    assert [
        (row.typed[:-2] == row.known, row.edit_distance) for row in matches_df.collect()
    ] == [(True, 2)] * 50
    assert "Broadcast" not in matches_df._jdf.queryExecution().executedPlan().toString()
