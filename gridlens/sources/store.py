"""Report storage where each written period is replaced whole.

A report table lives in one folder.  Every run writes its rows into a fresh
folder of its own (``run=<id>/grain=<g>``, with the rows of a period beside
each other) and then appends one small commit file naming the periods it
replaced.  Readers take, per period, the rows of the latest commit's run.
The number of files follows the amount of data, not the number of periods.  So:

* a period written with an empty result reads as empty (its commit entry
  points at a run without rows of it);
* periods not named in a commit keep their earlier rows;
* a run that fails before its commit changes nothing, so every period is
  either fully old or fully new;
* re-running the same call leaves the same readable content.

Nothing is ever deleted or rewritten in place; superseded run folders stay
until an operator compacts the table.  This gives the replace-a-partition
semantics of a transactional table format with plain Parquet and Spark.

The commit log is tiny (one row per period per run) and is read on the
Spark driver to choose folders; the data itself is only read by executors.
"""

from __future__ import annotations

import datetime as _dt
import os
import uuid
from collections.abc import Callable
from functools import reduce
from operator import or_

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMITS = "_commits"
ALL = "all"  # period value of tables that are not split by period
COMMIT_SCHEMA = T.StructType([
    T.StructField("grain", T.StringType()),
    T.StructField("period_key", T.StringType()),
    T.StructField("run", T.StringType()),
    T.StructField("rows", T.LongType()),
    T.StructField("committed_at", T.TimestampNTZType()),
])


def work_root(spark: SparkSession) -> str:
    """Shared scratch folder for staging: the session's checkpoint folder.

    On a cluster this is the shared folder named by ``spark.checkpoint.dir``.
    Only when the session has none and runs in local mode is a local temporary
    folder set as the checkpoint folder; a cluster session without one is an
    error, since executors on other machines could not see a local folder.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        conf = spark.conf.get("spark.checkpoint.dir", None)
        if conf:
            sc.setCheckpointDir(conf)
        elif not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
        else:
            import tempfile

            sc.setCheckpointDir(tempfile.mkdtemp(prefix="gridlens-"))
        root = sc.getCheckpointDir()
    return root


def new_run_id() -> str:
    """Sortable, unique id of one write."""
    now = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{now}-{uuid.uuid4().hex[:8]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def small_table(spark: SparkSession, rows: list[tuple], schema: str | T.StructType) -> DataFrame:
    """A few rows as a DataFrame that Spark plans as literal rows, so reading it starts no Python workers."""
    if not rows:
        return spark.createDataFrame([], schema)
    schema = schema if isinstance(schema, T.StructType) else T.StructType.fromDDL(schema)
    columns = [pa.array(c) for c in zip(*rows, strict=True)]
    return spark.createDataFrame(pa.table(columns, names=schema.names), schema)


def commits(spark: SparkSession, target: str) -> DataFrame:
    """All commit entries of a table (empty when the table does not exist yet)."""
    path = os.path.join(target, COMMITS)
    if not _exists(spark, path):
        return spark.createDataFrame([], COMMIT_SCHEMA)
    return spark.read.schema(COMMIT_SCHEMA).parquet(path)


def current_runs(spark: SparkSession, target: str) -> list[tuple[str, str, str, int]]:
    """(grain, period_key, run, rows) of the latest commit of every period."""
    latest = commits(spark, target).groupBy("grain", "period_key").agg(
        F.max(F.struct("run", "rows")).alias("c")
    )
    return [(r["grain"], r["period_key"], r["c"]["run"], r["c"]["rows"]) for r in latest.collect()]


def _run_path(target: str, grain: str, run: str) -> str:
    return os.path.join(target, f"run={run}", f"grain={grain}")


def read_store(spark: SparkSession, target: str, grain: str | None = None, period_keys=None) -> DataFrame | None:
    """Current rows of a stored report (optionally one grain and some periods), with
    its ``grain`` and ``period_key``; ``None`` when nothing is stored."""
    keys = None if period_keys is None else {str(k) for k in period_keys}
    return _read(spark, target, lambda g, k: (grain is None or g == grain) and (keys is None or k in keys))


def read_grains(spark: SparkSession, target: str, periods: dict[str, list[str]]) -> DataFrame | None:
    """As ``read_store``, for the periods of several grains (grain -> period keys)."""
    keys = {(g, str(k)) for g, ks in periods.items() for k in ks}
    return _read(spark, target, lambda g, k: (g, k) in keys)


def _read(spark: SparkSession, target: str, chosen: Callable[[str, str], bool]) -> DataFrame | None:
    wanted = [(g, k, run) for g, k, run, n in current_runs(spark, target) if n and chosen(g, k)]
    if not wanted:
        return None
    paths = sorted({_run_path(target, g, run) for g, _, run in wanted})
    stored = spark.read.parquet(paths[0]).schema
    full = T.StructType([*stored.fields, T.StructField("run", T.StringType()), T.StructField("grain", T.StringType())])
    rows = spark.read.schema(full).option("basePath", target).parquet(*paths)
    # the range reaches the scan, where it skips other periods
    periods = [k for _, k, _ in wanted]
    rows = rows.where(F.col("period_key").between(min(periods), max(periods)))
    current = small_table(spark, wanted, "grain string, period_key string, run string")
    columns = [c for c in stored.names if c != "period_key"]
    return rows.join(current, ["grain", "period_key", "run"], "left_semi").select(*columns, "grain", "period_key")


def replace_periods(df: DataFrame, target: str, grain: str, period_keys) -> DataFrame:
    """Store ``df`` (with columns grain and period_key) replacing each period of ``period_keys`` whole.

    Returns one row per replaced period: grain, period_key, rows.
    """
    return replace_grains(df, target, {grain: period_keys})


def replace_grains(
    df: DataFrame, target: str, periods: dict[str, list[str]], expand: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """As ``replace_periods``, for the periods of several grains (grain -> period keys) in one commit.

    With ``expand`` the rows of ``df`` are short forms: they are dealt to the files first and then turned into the rows to
    store, so that a row which stands for many is moved once.
    """
    spark = df.sparkSession
    keys = {g: sorted({str(k) for k in ks}) for g, ks in periods.items()}
    run = new_run_id()
    run_path = os.path.join(target, f"run={run}")
    replaced = [(F.col("grain") == g) & F.col("period_key").isin(*ks) for g, ks in keys.items() if ks]
    rows = df.where(reduce(or_, replaced)) if replaced else df.limit(0)
    # 1. compute once into this run's own folder; nothing readable changes yet
    # one shuffle keeps the rows of a period together, and the days of a month, which coarser reports merge;
    # Spark splits a large one over several tasks
    month = F.substring("period_key", 1, 6)
    rows = rows.withColumn("_month", month).hint("rebalance", "grain", "_month").drop("_month")
    rows = rows.sortWithinPartitions("grain", "period_key")
    rows = expand(rows) if expand else rows
    if len(keys) == 1:
        # its folder is known, so Spark need not sort the rows by it
        rows.drop("grain").write.option("maxRecordsPerFile", 5_000_000).parquet(_run_path(target, *keys, run))
    else:
        rows.write.option("maxRecordsPerFile", 5_000_000).partitionBy("grain").parquet(run_path)
    written = spark.read.schema("period_key string, grain string").parquet(run_path)
    counts = {(r["grain"], r["period_key"]): r["count"] for r in written.groupBy("grain", "period_key").count().collect()}
    # 2. commit: one file naming every replaced period; readers switch to it atomically
    now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    done = [(g, k, counts.get((g, k), 0)) for g, ks in keys.items() for k in ks]
    commit = small_table(spark, [(g, k, run, n, now) for g, k, n in done], COMMIT_SCHEMA).coalesce(1)
    commit.write.mode("append").parquet(os.path.join(target, COMMITS))
    return small_table(spark, done, "grain string, period_key string, rows bigint")


def stored_periods(spark: SparkSession, target: str) -> DataFrame:
    """grain, period_key and row count of every period a table currently holds."""
    runs = current_runs(spark, target)
    return spark.createDataFrame([(g, k, int(n)) for g, k, _, n in runs], "grain string, period_key string, rows bigint")
