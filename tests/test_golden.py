"""Small worked cases for the rules the reports follow, on rows built here."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gridlens.functions import classify
from gridlens.functions.periods import DAY, MONTH, QUARTER, WEEK, period_key, py_period_key
from gridlens.operators import alarms as AL
from gridlens.operators import status as S
from gridlens.plans import alarm_reports as AR
from gridlens.plans import status_reports as SR
from gridlens.plans import ticket_trip_reports as TT

D = dt.date
TS = dt.datetime

ORG = [
    ("P", "37", "Province", "3", None, None),
    ("C1", "3701", "City", "4", "P", "Province"),
    ("N1", "370101", "County", "5", "C1", "City"),
    ("T1", "370101001", "Crew", "8", "N1", "County"),
]
ORG_SCHEMA = "unit_id string, unit_code string, unit_name string, unit_level string, parent_id string, parent_name string"
FEEDER_SCHEMA = (
    "asset_id string, name string, city_id string, crew_id string, rural_flag string, line_type string, "
    "rating double, length double, voltage_class string, commissioned_at timestamp_ntz, run_number string, "
    "start_address string, end_address string"
)
READING_SCHEMA = (
    "asset_id string, ts timestamp_ntz, dt date, uab double, ubc double, uca double, ia double, ib double, "
    "ic double, p double, q double"
)
ALARM_SCHEMA = (
    "asset_kind string, asset_id string, code string, severity string, alarm_date date, dt date, duration double, "
    "occurrences bigint, under_comp bigint, over_comp bigint, low_points bigint, high_points bigint, unit_id string, "
    "unit_level string, crew_id string, area string, ownership string"
)


def feeder(asset_id="F1", rating=200.0):
    return (asset_id, "line", "C1", "T1", "0", "1", rating, 10.0, "10", None, None, None, None)


def reading(ts, p, q=0.0, asset_id="F1"):
    return (asset_id, ts, ts.date(), 220.0, 220.0, 220.0, 1.0, 1.0, 1.0, p, q)


def test_peak_mean_and_load_factor(spark):
    # peak 40 first reached at 00:15; mean 30; load factor 0.75
    day = D(2024, 1, 1)
    rows = [reading(TS(2024, 1, 1, 0, m), p) for m, p in ((0, 10.0), (15, 40.0), (30, 40.0), (45, 30.0))]
    out = SR.feeder_status_daily(
        spark.createDataFrame([feeder()], FEEDER_SCHEMA), spark.createDataFrame(ORG, ORG_SCHEMA),
        spark.createDataFrame(rows, READING_SCHEMA), day, D(2024, 1, 2),
    ).first()
    assert out["max_p"] == 40.0 and out["max_p_at"] == TS(2024, 1, 1, 0, 15)
    assert out["mean_p"] == 30.0 and out["load_factor"] == 0.75
    assert out["expected_samples"] == 96 and out["samples_p"] == 4 and out["samples_pf"] == 0


def test_null_power_blanks_the_mean_and_silent_days_are_null(spark):
    rows = [reading(TS(2024, 1, 1, 0, 0), 10.0), reading(TS(2024, 1, 1, 0, 15), None), reading(TS(2024, 1, 1, 0, 30), 30.0)]
    out = SR.feeder_status_daily(
        spark.createDataFrame([feeder()], FEEDER_SCHEMA), spark.createDataFrame(ORG, ORG_SCHEMA),
        spark.createDataFrame(rows, READING_SCHEMA), D(2024, 1, 1), D(2024, 1, 3),
    ).orderBy("day").collect()
    assert out[0]["samples_p"] == 2 and out[0]["mean_p"] is None
    silent = out[1]
    assert silent["day"] == D(2024, 1, 2)
    assert silent["max_p"] is None and silent["expected_samples"] is None and silent["samples_p"] is None


def test_load_rate_uses_the_row_with_the_largest_stored_s(spark):
    df = spark.createDataFrame(
        [("M1", TS(2024, 1, 1), D(2024, 1, 1), 3.0, 4.0, 6.0, 10.0)],
        "device_id string, ts timestamp_ntz, dt date, p double, q double, s double, multiplier double",
    )
    for c in ("ua", "ub", "uc", "ia", "ib", "ic"):
        df = df.withColumn(c, F.lit(None).cast("double"))
    stats = S.reading_stats(df, ["device_id", "dt"])
    for rating, expected in ((200.0, 30.0), (0.0, None)):
        out = stats.withColumn("rating", F.lit(rating)).select(*S.finish_status("rating")).first()
        assert out["max_s"] == 5.0
        assert out["load_rate"] == expected


def test_rollup_mean_is_unweighted_and_strict(spark):
    cols = ", ".join(f"{c} {'double' if not c.endswith('_at') else 'timestamp_ntz'}" for c in S.MEASURE_COLUMNS
                     if c not in S.COUNT_COLUMNS)
    schema = "asset_id string, grain string, period_key string, period_start date, " + cols + ", " + ", ".join(
        f"{c} bigint" for c in S.COUNT_COLUMNS)
    base = {c: None for c in S.MEASURE_COLUMNS}

    def row(mean, p):
        r = dict(base, mean_p=mean, max_p=p, max_p_at=TS(2024, 1, 1), expected_samples=96, samples_p=1)
        return ("F1", "week", "202401", D(2024, 1, 1), *[r[c] for c in S.MEASURE_COLUMNS if c not in S.COUNT_COLUMNS],
                *[r[c] for c in S.COUNT_COLUMNS])

    df = spark.createDataFrame([row(10.0, 20.0), row(20.0, 40.0)], schema)
    out = S.merge_status(df, ["asset_id"]).first()
    assert out["mean_p"] == 15.0 and out["max_p"] == 40.0 and out["load_factor"] == 15.0 / 40.0
    assert out["expected_samples"] == 192 and out["samples_ua"] is None


def alarm(code, severity, duration, day, asset="F1", kind="feeder"):
    return (kind, asset, code, severity, day, day, duration, 1, 0, 0, 0, 0, "N1", "5", "T1", "2", "1")


def test_phase_family_and_repeated_rows(spark):
    # made-up alarm rows: a repeated 00130 counts once; 0013R gathers the phase codes
    day = D(2024, 1, 1)
    rows = [alarm("00130", "2", 5.0, day), alarm("00130", "2", 5.0, day), alarm("00131", "1", 7.0, day)]
    out = AR.feeder_alarms_daily(
        spark.createDataFrame([feeder()], FEEDER_SCHEMA), spark.createDataFrame(rows, ALARM_SCHEMA), day, D(2024, 1, 2)
    )
    got = {r["code"]: r for r in out.collect()}
    assert set(got) == {"00130", "00131", "0013R"}
    assert got["0013R"]["min_severity"] == "1" and got["0013R"]["duration"] == 12.0


def test_identical_alarms_on_two_days_both_count(spark):
    rows = [alarm("00110", "3", 5.0, D(2024, 1, 1)), alarm("00110", "3", 5.0, D(2024, 1, 2))]
    out = AR.feeder_alarms_rollup(
        spark.createDataFrame([feeder()], FEEDER_SCHEMA), spark.createDataFrame(rows, ALARM_SCHEMA), MONTH,
        D(2024, 1, 1), D(2024, 2, 1),
    ).first()
    assert out["duration"] == 10.0 and out["alarm_days"] == 2


def test_quarantine_lists_failed_rules_in_order(spark):
    rows = [alarm("99999", None, -1.0, D(2024, 1, 1), kind="transformer"), alarm("00110", "1", 1.0, D(2024, 1, 1), kind="transformer")]
    ok, bad = AL.quarantine(spark.createDataFrame(rows, ALARM_SCHEMA))
    assert ok.count() == 1
    assert bad.first()["failed_rules"] == ["code", "severity", "duration"]


def test_bands_and_repair_bands(spark):
    df = spark.createDataFrame([(99.0, 11.5), (100.0, 12.0), (315.0, 24.0), (500.0, None), (None, -1.0)],
                               "rating double, hours double")
    out = df.select(classify.capacity_band("rating").alias("b"), classify.repair_band("hours").alias("r")).collect()
    assert [r["b"] for r in out] == [1, 2, 3, 4, 4]
    assert [r["r"] for r in out] == ["401", "402", "403", "403", "401"]


def test_iso_weeks(spark):
    df = spark.createDataFrame([(D(2018, 12, 31),), (D(2017, 1, 1),)], "d date")
    assert [r[0] for r in df.select(period_key("d", WEEK)).collect()] == ["201901", "201652"]
    assert py_period_key(D(2018, 12, 31), WEEK) == "201901"


SWITCH_SCHEMA = "switch_id string, switch_name string, unit_id string, rural_flag string, feeder_id string"
EVENT_SCHEMA = "switch_id string, switch_state string, ts timestamp_ntz"
TAG_SCHEMA = "switch_id string, ts timestamp_ntz"


def test_a_tag_removes_the_month_but_not_the_day(spark):
    events = spark.createDataFrame([("S1", "0", TS(2024, 1, 3, 8))], EVENT_SCHEMA)
    tags = spark.createDataFrame([("S1", TS(2024, 1, 20, 9))], TAG_SCHEMA)
    day = TT.untagged_trips(events, tags, DAY, D(2024, 1, 1), D(2024, 2, 1))
    month = TT.untagged_trips(events, tags, MONTH, D(2024, 1, 1), D(2024, 2, 1))
    assert day.count() == 1 and month.count() == 0


def _trip_frames(spark, trips):
    events = spark.createDataFrame([("S1", "0", t) for t in trips], EVENT_SCHEMA)
    tags = spark.createDataFrame([], TAG_SCHEMA)
    switches = spark.createDataFrame([("S1", "s", "N1", "0", "F1")], SWITCH_SCHEMA)
    feeders = spark.createDataFrame([feeder()], FEEDER_SCHEMA)
    return events, tags, switches, feeders


def test_year_to_date_and_previous_period(spark):
    trips = [TS(2017, 1, 5), TS(2017, 1, 6), TS(2017, 3, 1), TS(2017, 3, 2), TS(2017, 3, 3)]
    events, tags, switches, feeders = _trip_frames(spark, trips)
    ytd = {r["month"]: r for r in TT.trip_year_to_date(events, tags, switches, feeders, D(2017, 1, 1), D(2018, 1, 1)).collect()}
    assert set(ytd) == {"201701", "201703"} and ytd["201703"]["trips_ytd"] == 5
    ratios = {r["period_key"]: r for r in TT.trip_period_ratios(events, tags, switches, feeders, MONTH, D(2017, 1, 1), D(2018, 1, 1)).collect()}
    assert ratios["201703"]["prev_ratio_trips"] is None


def test_prior_year_ratio_of_quarters(spark):
    trips = [TS(2016, 4, 1, h) for h in range(4)] + [TS(2016, 10, 1, h) for h in range(8)] + [TS(2017, 4, 1, h) for h in range(6)]
    events, tags, switches, feeders = _trip_frames(spark, trips)
    out = {r["period_key"]: r for r in TT.trip_period_ratios(events, tags, switches, feeders, QUARTER, D(2016, 1, 1), D(2018, 1, 1)).collect()}
    assert out["201702"]["yoy_ratio_trips"] == 1.5
    assert out["201702"]["prev_ratio_trips"] is None


def test_trips_per_length_counts_the_line_per_trip(spark):
    events, tags, switches, feeders = _trip_frames(spark, [TS(2024, 1, 1, 1), TS(2024, 1, 1, 2)])
    org = spark.createDataFrame(ORG, ORG_SCHEMA)
    out = TT.trip_summary(events, tags, switches, feeders, org, MONTH, D(2024, 1, 1), D(2024, 2, 1))
    row = out.where((F.col("unit_id") == "N1") & (F.col("area") == "2")).first()
    assert row["trips"] == 2 and row["trips_per_length"] == pytest.approx(0.1)


def test_reliability_rate_and_cumulative(spark):
    org = spark.createDataFrame(ORG, ORG_SCHEMA)
    transformers = spark.createDataFrame(
        [(f"X{i}", "pole", "t", "C1", "N1", "0", "01", 100.0, "10", "1", None) for i in range(10)],
        "asset_id string, mount string, name string, city_id string, crew_id string, rural_flag string, "
        "ownership_code string, rating double, voltage_class string, run_state string, commissioned_at timestamp_ntz",
    )
    outages = spark.createDataFrame(
        [("N1", "1", "crew", "month", D(2017, 1, 1), 0.0, 0.0, 0.0), ("N1", "1", "crew", "month", D(2017, 2, 1), 60.0, 7.2, 0.0)],
        "unit_id string, area string, scope string, grain string, period_start date, planned double, unplanned double, fault double",
    )
    out = {r["period_key"]: r for r in TT.supply_reliability(outages, transformers, org, MONTH, D(2017, 1, 1), D(2017, 3, 1)).collect()}
    assert out["201701"]["rate"] == 100.0
    assert out["201702"]["rate"] == 99.0
    assert out["201702"]["cumulative"] == pytest.approx(99.52542, abs=1e-5)


def _two_days_of_a_year(spark):
    rows = [reading(TS(2024, 1, 1, 0, 0), 10.0), reading(TS(2024, 3, 5, 0, 0), 30.0)]
    return (spark.createDataFrame([feeder(), feeder("F2")], FEEDER_SCHEMA), spark.createDataFrame(ORG, ORG_SCHEMA),
            spark.createDataFrame(rows, READING_SCHEMA))


def test_silent_days_of_feeders_are_counted_but_not_sorted(spark, monkeypatch):
    merged, merge = [], S.merge_status
    monkeypatch.setattr(S, "merge_status", lambda rows, *args, **kw: merged.append(rows.count()) or merge(rows, *args, **kw))
    tables, spans = _two_days_of_a_year(spark), {"month": (D(2024, 1, 1), D(2024, 4, 1))}
    out = SR.feeder_status_rollups(*tables, spans)
    from_days = SR.rollup_feeder_status(SR.feeder_status_daily(*tables, D(2024, 1, 1), D(2024, 4, 1)), spans)
    assert merged == [2, 2]
    rows = out.orderBy("asset_id", "period_start").collect()
    assert rows == from_days.select(*out.columns).orderBy("asset_id", "period_start").collect()
    assert [(r["asset_id"], r["period_key"], r["max_p"]) for r in rows] == [
        ("F1", "202401", 10.0), ("F1", "202402", None), ("F1", "202403", 30.0),
        ("F2", "202401", None), ("F2", "202402", None), ("F2", "202403", None)]
    assert {(r["mean_p"], r["expected_samples"]) for r in rows} == {(None, None)}


def test_silent_months_of_feeders_are_counted_but_not_sorted(spark, monkeypatch):
    merged, merge = [], S.merge_status
    monkeypatch.setattr(S, "merge_status", lambda rows, *args, **kw: merged.append(rows.count()) or merge(rows, *args, **kw))
    out = SR.feeder_status_longs(*_two_days_of_a_year(spark), {"year": (D(2024, 1, 1), D(2025, 1, 1))})
    assert merged == [2, 2]
    rows = out.orderBy("asset_id").collect()
    assert [(r["asset_id"], r["period_key"], r["max_p"], r["max_p_at"], r["min_p"], r["mean_p"]) for r in rows] == [
        ("F1", "2024", 30.0, TS(2024, 3, 5), 10.0, None), ("F2", "2024", None, None, None, None)]
