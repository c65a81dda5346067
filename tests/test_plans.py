"""Physical plans: filters reach the scan, dimensions are broadcast, no Python in the trip path."""

from tripwise.operators import audit, reports
from tripwise.plans import common as C


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_pushes_the_time_filter_and_prunes_columns(spark, data_dir):
    plan = _plan(C.clean(C.inputs(spark, f"{data_dir}/sf0.001")))
    assert "PushedFilters: [IsNotNull(tpep_pickup_datetime), GreaterThanOrEqual(tpep_pickup_datetime" in plan
    assert "Airport_fee" not in plan and "VendorID" not in plan
    assert "Python" not in plan
    assert "*(1)" in plan  # the scan, filter and metrics run inside whole-stage code generation


def test_zone_joins_are_broadcast_semi_and_anti_joins(spark, data_dir):
    plan = _plan(audit.compliance_stats(C.entering(C.inputs(spark, f"{data_dir}/sf0.001"))))
    assert "BroadcastHashJoin" in plan and "LeftAnti" in plan and "LeftSemi" in plan
    assert "SortMergeJoin" not in plan and "CartesianProduct" not in plan and "NestedLoop" not in plan


def test_monthly_kpis_aggregate_partially_before_the_shuffle(spark, data_dir):
    plan = _plan(reports.monthly_kpis(C.clean(C.inputs(spark, f"{data_dir}/sf0.001"))))
    assert plan.count("HashAggregate") >= 2 and "Exchange hashpartitioning" in plan
    assert "Python" not in plan
