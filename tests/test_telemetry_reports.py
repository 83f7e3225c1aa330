"""Worked cases for silences, line losses, weighted means, left-out rows and the calendar, on rows built here."""

import datetime as dt
import os

from pyspark.sql import functions as F

from gridlens.functions.periods import period_calendar
from gridlens.plans import telemetry_reports as TR
from gridlens.sources.tables import Tables

D, TS = dt.date, dt.datetime
READING = "asset_id string, ts timestamp_ntz, dt date, p double"
METER = "metering_id string, ts timestamp_ntz, dt date, p double, multiplier double"
LINK = "asset_kind string, asset_id string, metering_id string, feeder_id string"
DAY = [D(2024, 3, 1) + dt.timedelta(days=i) for i in range(10)]


def at(day, minutes=0):
    return TS.combine(DAY[day], dt.time()) + dt.timedelta(minutes=minutes)


def test_silent_runs_and_reports_fill_the_range(spark):
    feeders = spark.createDataFrame([("F1",), ("F1",), ("F2",), ("F3",)], "asset_id string")
    transformers = spark.createDataFrame([("T1",)], "asset_id string")
    links = spark.createDataFrame([("transformer", "T1", "M1", "F1"), ("transformer", "T1", "M2", "F1"), ("feeder", "T1", "M3", None)], LINK)
    # F1 reports before the range and on days 3 and 4; F2 every day; F3 never; T1 through either meter
    reports = [("F1", i) for i in (0, 3, 4, 4)] + [("F2", i) for i in range(10)] + [("other", 5)]
    readings = spark.createDataFrame([(a, at(i), DAY[i], None) for a, i in reports], READING)
    meters = spark.createDataFrame([(m, at(i), DAY[i], 1.0, 1.0) for m, i in (("M1", 2), ("M2", 7), ("M3", 5))], METER)
    found = TR.telemetry_silences(feeders, transformers, links, readings, meters, DAY[2], DAY[8]).collect()
    number = {d: i for i, d in enumerate(DAY)} | {None: None}
    assert sorted((r.asset_id, number[r.silent_from], number[r.silent_to], r.days, str(number[r.last_report]), r.ongoing) for r in found) == [
        ("F1", 2, 2, 1, "0", False), ("F1", 5, 7, 3, "4", True), ("F3", 2, 7, 6, "None", True), ("T1", 3, 6, 4, "2", False),
    ]


def test_losses_count_only_quarter_hours_of_the_feeder(spark):
    feeders = spark.createDataFrame([("F1",), ("F2",)], "asset_id string")
    links = spark.createDataFrame([("transformer", "T1", "M1", "F1"), ("transformer", "T2", "M1", "F1"), ("transformer", "T3", "M2", "F1")], LINK)
    # 4 MW and 8 MW in one quarter-hour are 1.5 MWh; the repeated reading counts once; the late one belongs to its own time
    rows = [("F1", at(0, 0), DAY[0], 4.0), ("F1", at(0, 14), DAY[0], 8.0), ("F1", at(0, 14), DAY[0], 8.0), ("F1", at(0, 15), DAY[2], 2.0),
            ("F1", at(0, 30), DAY[0], None), ("F2", at(1, 5), DAY[1], 0.0)]
    meters = [("M1", at(0, 1), DAY[0], 40.0, 100.0), ("M1", at(0, 31), DAY[0], 999.0, 100.0), ("M1", at(0, 16), DAY[0], 5.0, None)]
    found = TR.feeder_line_loss(feeders, links, spark.createDataFrame(rows, READING), spark.createDataFrame(meters, METER), {"day": (DAY[0], DAY[3])})
    first, second = sorted(found.collect())
    assert tuple(first) == ("F1", "day", "20240301", 2, 2.0, 2, 1, 1.0, 1.0, 50.0)
    assert tuple(second) == ("F2", "day", "20240302", 1, 0.0, 0, 0, None, None, None)


def test_days_weigh_by_their_samples_and_months_give_the_quarter(spark, small_dir):
    org = spark.createDataFrame([("C", "crew", "8", None, None)], "unit_id string, unit_name string, unit_level string, parent_id string, parent_name string")
    t = Tables(spark, small_dir)
    feeders = t.feeders.limit(1).withColumns({"asset_id": F.lit("F1"), "crew_id": F.lit("C")})
    rows = [("F1", at(4, i), DAY[4], 10.0) for i in range(96)] + [("F1", at(5, i), DAY[5], 40.0) for i in range(48)] + [("F1", at(5), DAY[5], None)]
    none = t.transformer_readings.limit(0)
    out = TR.weighted_load_means(feeders, org, spark.createDataFrame(rows, READING), t.transformers, t.meter_links, none, {"month": (DAY[0], DAY[9])})
    assert [tuple(r) for r in out.collect()] == [("feeder", "F1", "month", "202403", 144, 20.0, 40.0, 0.5)]
    spans = {g: (D(2024, 1, 1), D(2024, 4, 1)) for g in ("month", "quarter")}
    rows = TR.weighted_load_means(t.feeders, t.org_units, t.feeder_readings, t.transformers, t.meter_links, t.transformer_readings, spans).collect()
    months = {}
    for r in rows:
        if r.grain == "month":
            n, total = months.get(r[:2], (0, 0.0))
            months[r[:2]] = n + r.samples_p, total + r.samples_p * r.mean_p
    quarters = {r[:2]: r for r in rows if r.grain == "quarter"}
    assert quarters and months.keys() == quarters.keys()
    assert all(n == quarters[k].samples_p and abs(total / n - quarters[k].mean_p) < 1e-9 for k, (n, total) in months.items())


def test_every_row_has_one_reason(spark, data_root):
    t = Tables(spark, os.path.join(data_root, "odd"))
    lo, hi = D(2020, 1, 1), D(2030, 1, 1)
    out = TR.excluded_facts(t.feeder_readings, t.transformer_readings, t.alarms, t.switch_events, t.switch_tags, t.switches,
                            t.feeders, t.transformers, t.meter_links, t.org_units, lo, hi)
    sums = {(r.source, r.day): r.n for r in out.groupBy("source", "day").agg(F.sum("rows").alias("n")).collect()}
    for name in ("feeder_readings", "transformer_readings", "alarms", "switch_events"):
        day = F.to_date("ts") if name == "switch_events" else F.col("dt")
        whole = {(name, r.day): r["count"] for r in getattr(t, name).groupBy(day.alias("day")).count().collect()}
        assert whole == {k: n for k, n in sums.items() if k[0] == name}


def test_calendar_keys_of_neighbouring_periods(spark):
    dates = spark.createDataFrame([(D(2020, 1, 5),), (D(2025, 1, 2),), (None,)], "day date")
    rows = {(r.grain, r.period_key): r for r in period_calendar(dates, "day").collect()}
    quarter, week = rows["quarter", "202401"], rows["week", "202501"]
    assert (quarter.previous_key, quarter.prior_year_key, quarter.days) == ("202304", "202301", 91)
    assert (week.period_start, week.hours_before, week.previous_key) == (D(2024, 12, 30), 8736, "202452")
    assert rows["day", "20240229"].prior_year_key is None and rows["day", "20240301"].prior_year_key == "20230301"
    assert rows["week", "202053"].prior_year_key is None and rows["year", "2024"].expected_samples == 366 * 96
    for grain in ("day", "week", "month", "quarter", "half", "year"):
        periods = sorted((r.period_start, r.period_end) for r in rows.values() if r.grain == grain)
        assert all(a[1] == b[0] for a, b in zip(periods, periods[1:], strict=False))
