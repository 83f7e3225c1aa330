"""Reading the input tables.

Each input is one Parquet dataset named after the table inside a data folder,
e.g. ``<root>/feeder_readings.parquet``.  Fact tables are filtered on their
day column right at the scan, so Parquet row-group statistics (and directory
partitions when the tables are stored partitioned by ``dt``) prune what is
read; Catalyst prunes the columns.
"""

from __future__ import annotations

import datetime as _dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.functions.periods import in_span, py_date

TABLES = (
    "org_units",
    "feeders",
    "transformers",
    "meter_links",
    "feeder_readings",
    "transformer_readings",
    "alarms",
    "tickets",
    "switches",
    "switch_events",
    "switch_tags",
    "outages",
)


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table of a data folder."""
    return spark.read.parquet(table_path(root, name))


def scan_period(df: DataFrame, day_col: str, lo, hi) -> DataFrame:
    """Rows whose ``day_col`` lies in ``[lo, hi)``; the filter is pushed to the scan."""
    return df.where(in_span(day_col, lo, hi))


class Tables:
    """Lazy accessor for the input tables of one data folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)


def day_range(df: DataFrame, *day_cols: str) -> tuple[_dt.date, _dt.date]:
    """``[first, last + 1)`` over the given date columns of ``df``.

    Used to run a report over a whole table.  Only two values reach the Spark
    driver; the aggregate itself runs on the executors.
    """
    aggs = []
    for c in day_cols:
        aggs += [F.min(c).alias(f"lo_{c}"), F.max(c).alias(f"hi_{c}")]
    row = df.agg(*aggs).first()
    los = [row[f"lo_{c}"] for c in day_cols if row[f"lo_{c}"] is not None]
    his = [row[f"hi_{c}"] for c in day_cols if row[f"hi_{c}"] is not None]
    if not los:
        today = _dt.date(1970, 1, 1)
        return today, today
    return py_date(min(los)), py_date(max(his)) + _dt.timedelta(days=1)
