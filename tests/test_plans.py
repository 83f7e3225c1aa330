"""Physical plans: filters reach the scan, no cartesian products, no Python in the reports."""

import pytest

from gridlens.plans import folder_runs

REPORTS = [
    "feeder_status_daily", "feeder_status_rollup", "transformer_status_daily", "transformer_status_long",
    "feeder_alarms_rollup", "transformer_alarms_daily", "ticket_summary", "trip_summary", "supply_reliability",
    "feeder_completeness_crew", "transformer_completeness_rollup", "feeder_unit_alarms_city",
    "transformer_unit_alarms_crew", "feeder_alarm_breakdown", "completeness_direct", "asset_coverage",
]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORTS)
def test_no_cartesian_products_or_python(spark, small_dir, name):
    plan = plan_of(getattr(folder_runs, name)(spark, small_dir))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


@pytest.mark.parametrize("name,column", [
    ("feeder_status_daily", "dt"), ("transformer_status_daily", "dt"), ("feeder_alarms_daily", "dt"),
    ("ticket_summary", "stat_date"),
])
def test_day_filters_are_pushed_to_the_scan(spark, small_dir, name, column):
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    plan = plan_of(getattr(folder_runs, name)(spark, small_dir))
    assert f"GreaterThanOrEqual({column}," in plan and f"LessThan({column}," in plan


def test_org_tree_is_broadcast_only_while_spark_allows_its_size(spark):
    from pyspark.sql import functions as F

    from gridlens.operators import assets as A

    units = spark.range(5).select(
        F.col("id").cast("string").alias("unit_id"), F.lit("u").alias("unit_name"), F.lit("4").alias("unit_level"),
        F.lit(None).cast("string").alias("parent_id"), F.lit(None).cast("string").alias("parent_name"),
    )
    facts = spark.range(100).select(F.col("id").cast("string").alias("unit_id"))
    assert "BroadcastHashJoin" in plan_of(facts.join(A.org_dim(units), "unit_id"))
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        large = plan_of(facts.join(A.org_dim(units), "unit_id"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "BroadcastHashJoin" not in large


@pytest.mark.parametrize("name", ["trip_summary", "trip_period_ratios"])
def test_ratios_to_other_periods_read_the_events_once_per_report(spark, small_dir, name):
    plan = getattr(folder_runs, name)(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    reads = [line for line in plan.splitlines() if "Relation [" in line and "switch_state" in line]
    assert len(reads) == {"trip_summary": 1, "trip_period_ratios": 2}[name]  # ratios are given for months and for quarters


def test_unit_alarms_join_groups_before_giving_each_its_items(spark, small_dir):
    plan = folder_runs.feeder_unit_alarms_crew(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    lines = plan.splitlines()
    joins = [i for i, line in enumerate(lines) if "Join LeftOuter" in line]
    items = [i for i, line in enumerate(lines) if "Generate explode([" in line and "load_" in line]
    assert items and items[0] < joins[0]
