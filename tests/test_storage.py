"""Period replacement, partition audit, schema conformance and the streams."""

import datetime as dt
import os

from pyspark.sql import functions as F

from gridlens.plans import folder_runs
from gridlens.plans import status_reports as SR
from gridlens.operators import alarms as AL
from gridlens.sources import store as ST
from gridlens.sources.conform import TICKETS_SCHEMA, as_text, conform_schema
from gridlens.sources.oracle import normalized, same_rows

SCHEMA = "v long, grain string, period_key string"


def test_replacing_a_period_with_nothing_empties_it_and_keeps_the_rest(spark, tmp_path):
    target = str(tmp_path / "t")
    first = spark.createDataFrame([(1, "month", "202401"), (2, "month", "202401"), (3, "month", "202402")], SCHEMA)
    ST.replace_periods(first, target, "month", ["202401", "202402"])
    empty = spark.createDataFrame([], SCHEMA)
    ST.replace_periods(empty, target, "month", ["202401"])
    held = {r["period_key"]: r["rows"] for r in ST.stored_periods(spark, target).collect()}
    assert held == {"202401": 0, "202402": 1}
    rows = ST.read_store(spark, target).collect()
    assert [(r["v"], r["period_key"]) for r in rows] == [(3, "202402")]


def test_rerunning_the_same_write_leaves_the_same_content(spark, tmp_path):
    target = str(tmp_path / "t")
    df = spark.createDataFrame([(1, "day", "20240101"), (1, "day", "20240101")], SCHEMA)
    for _ in range(2):
        ST.replace_periods(df, target, "day", ["20240101"])
    assert ST.read_store(spark, target).count() == 2


def test_an_unfinished_run_changes_nothing(spark, tmp_path):
    target = str(tmp_path / "t")
    ST.replace_periods(spark.createDataFrame([(1, "day", "20240101")], SCHEMA), target, "day", ["20240101"])
    # rows written by a run that never committed are not read
    spark.createDataFrame([(9, "day", "20240101")], SCHEMA).write.partitionBy("grain", "period_key").parquet(
        os.path.join(target, "run=99999999T000000000000-deadbeef"))
    assert [r["v"] for r in ST.read_store(spark, target).collect()] == [1]


def test_conforming_the_text_copy_returns_the_table(spark, small_dir):
    tickets = spark.read.parquet(os.path.join(small_dir, "tickets.parquet"))
    back = conform_schema(as_text(tickets), TICKETS_SCHEMA)
    assert back.schema == tickets.schema or [f.dataType for f in back.schema] == [f.dataType for f in tickets.schema]
    assert back.exceptAll(tickets).count() == 0 and tickets.exceptAll(back).count() == 0


def test_junk_values_become_null(spark):
    # made-up text values, some unparseable
    df = spark.createDataFrame(
        [("1", " 2024-01-02 ", "2024-13-01 00:00:00", "12x", "NaN")],
        "ticket_id string, stat_date string, reported_at string, customers string, crew_duration string",
    )
    out = conform_schema(df, TICKETS_SCHEMA.__class__([f for f in TICKETS_SCHEMA.fields if f.name in df.columns])).first()
    assert out["stat_date"] == dt.date(2024, 1, 2)
    assert out["reported_at"] is None and out["customers"] is None and out["crew_duration"] is None


def test_values_in_another_form_than_declared_become_null(spark):
    # made-up text values that a lenient reader would accept
    junk = {
        "date": ["2024", "2024-1-5", "2024-01-05 junk"], "timestamp_ntz": ["2024-01", "2024-01-05"],
        "bigint": ["12f", "1.5", "99999999999999999999"], "double": ["12f", "1.5d", "1e3", "Infinity", "NaN", ""],
    }
    for kind, values in junk.items():
        schema = spark.createDataFrame([], f"v {kind}").schema
        assert conform_schema(spark.createDataFrame([(v,) for v in values], "v string"), schema).where("v is not null").count() == 0
    good = conform_schema(spark.createDataFrame([("\t -1.50\r\n",)], "v string"), spark.createDataFrame([], "v double").schema)
    assert good.first()["v"] == -1.5


def test_a_large_period_is_written_by_several_tasks(spark, tmp_path):
    advisory = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(advisory)
    spark.conf.set(advisory, "64k")
    try:
        rows = spark.range(0, 200_000, 1, 8).select(F.xxhash64("id").alias("v"), F.lit("day").alias("grain"), F.lit("20240101").alias("period_key"))
        ST.replace_periods(rows, str(tmp_path / "t"), "day", ["20240101"])
    finally:
        spark.conf.set(advisory, before)
    stored = ST.read_store(spark, str(tmp_path / "t"))
    assert stored.count() == 200_000 and len(stored.inputFiles()) > 1


def test_alarm_stream_holds_each_distinct_passing_row_once(spark, small_dir):
    got = folder_runs.alarm_stream_ingest(spark, small_dir)
    alarms = spark.read.parquet(os.path.join(small_dir, "alarms.parquet")).select(*AL.ALARM_COLUMNS)
    ok, _ = AL.quarantine(alarms)
    want = ok.distinct()
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0


def test_telemetry_stream_equals_the_daily_report(spark, small_dir):
    got = folder_runs.telemetry_stream_status(spark, small_dir)
    want = folder_runs.transformer_status_daily(spark, small_dir)
    assert same_rows(normalized(got.collect()), normalized(want.collect()))
