"""JDBC source and sink against an in-process embedded database."""

import datetime as dt
import os

from gridlens.plans import folder_runs
from gridlens.sources.oracle import normalized, same_rows
from gridlens.sources.store import new_run_id


def options():
    return {"url": f"jdbc:derby:memory:t_{new_run_id().replace('-', '_')};create=true",
            "driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def test_report_write_reads_back_the_summary(spark, small_dir):
    got = folder_runs.jdbc_report_write(spark, small_dir)
    want = folder_runs.ticket_summary(spark, small_dir)
    assert same_rows(normalized(got.collect()), normalized(want.collect()))
