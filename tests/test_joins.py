"""The broadcast guard: hint small dimensions, fall back to a shuffled join beyond the limit."""

from tripwise.functions.joins import bounded_broadcast, broadcast_subset


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_small_side_is_broadcast_and_large_side_is_not(spark):
    facts = spark.range(1000).selectExpr("CAST(id % 50 AS INT) AS k", "id")
    dim = spark.range(10).selectExpr("CAST(id AS INT) AS k")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        small = facts.join(bounded_broadcast(dim, max_rows=100), "k", "left_semi")
        large = facts.join(bounded_broadcast(dim, max_rows=5), "k", "left_semi")
        assert "BroadcastHashJoin" in _plan(small)
        assert "BroadcastHashJoin" not in _plan(large) and "SortMergeJoin" in _plan(large)
        assert sorted(r.id for r in small.collect()) == sorted(r.id for r in large.collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_checked_side_is_counted_once_and_subsets_inherit_the_decision(spark):
    dim = bounded_broadcast(spark.range(10).selectExpr("CAST(id AS INT) AS k"), max_rows=100)
    assert bounded_broadcast(dim) is dim
    sub = broadcast_subset(dim, dim.select("k").distinct())
    facts = spark.range(100).selectExpr("CAST(id % 20 AS INT) AS k")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "BroadcastHashJoin" in _plan(facts.join(sub, "k", "left_semi"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
