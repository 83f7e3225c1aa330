"""Worked cases for interruptions, peak loads, detected alarms and load shapes, on rows built here."""

import datetime as dt
import math

import pytest

from gridlens.plans import load_shapes as LS
from gridlens.plans import network_reports as NR

D, TS = dt.date, dt.datetime
ORG = "unit_id string, unit_name string, unit_level string, parent_id string, parent_name string"
LINK = "asset_kind string, asset_id string, metering_id string, feeder_id string, unit_id string, pole_id string, address string, ct_ratio double, pt_ratio double"
METER = "metering_id string, ts timestamp_ntz, ua double, ub double, uc double, ia double, ib double, ic double, p double, q double, multiplier double"


@pytest.fixture(scope="module")
def network(spark):
    """A province, three transformers T1 to T3 with meters M1 to M3, the first two on feeder F1, the third on F2."""
    org = spark.createDataFrame([("P", "province", "3", None, None)], ORG)
    columns = "asset_id string, name string, city_id string, crew_id string, rural_flag string, ownership_code string, " \
        "rating double, voltage_class string, run_state string, commissioned_at timestamp_ntz"
    transformers = spark.createDataFrame([(f"T{i}", None, None, None, "0", None, 100.0, None, None, None) for i in (1, 2, 3)], columns)
    links = spark.createDataFrame([("transformer", f"T{i}", f"M{i}", f, None, None, None, None, None) for i, f in ((1, "F1"), (2, "F1"), (3, "F2"))], LINK)
    return org, transformers, links


def reading(meter, ts, volts=(220.0, 220.0, 220.0), amps=(1.0, 1.0, 1.0), p=1.0, q=0.0, multiplier=1.0):
    return (meter, ts, *volts, *amps, p, q, multiplier)


def test_open_switches_of_a_feeder_are_one_interruption(spark, network):
    org, transformers, links = network
    switches = spark.createDataFrame([("S1", "F1"), ("S1", "F1"), ("S2", "F1"), ("S3", "F2"), ("S4", None)], "switch_id string, feeder_id string")
    events = [
        # open over the end of the month; the second trip changes nothing
        ("S1", "0", TS(2024, 1, 31, 22)), ("S1", "0", TS(2024, 1, 31, 23)), ("S1", "1", TS(2024, 2, 1, 2)), ("S1", "1", TS(2024, 2, 1, 4)),
        # begins as the first one ends
        ("S2", "0", TS(2024, 2, 1, 2)), ("S2", "1", TS(2024, 2, 1, 3)),
        # tagged in January; without length; open until the last event of all
        ("S3", "0", TS(2024, 1, 5)), ("S3", "0", TS(2024, 2, 2)), ("S3", "1", TS(2024, 2, 2)), ("S3", "0", TS(2024, 2, 10)),
        ("S4", "0", TS(2024, 2, 11)),
    ]
    events = spark.createDataFrame(events + events[:2], "switch_id string, switch_state string, ts timestamp_ntz")
    tags = spark.createDataFrame([("S3", TS(2024, 1, 20))], "switch_id string, ts timestamp_ntz")
    out = NR.interruption_hours(events, tags, switches, transformers, links, org, "2024-01-01", "2024-04-01")
    rows = {r.period_key: tuple(r)[4:] for r in out.where("area = '1'").collect()}
    assert rows == {
        "202401": (3, 2, 2, 4.0, 4 / 3, 2 / 3), "202402": (3, 3, 1, 30.0, 10.0, 1 / 3), "202403": (3, 0, 0, 0.0, 0.0, 0.0),
    }


def test_the_units_peak_is_below_the_sum_of_single_peaks(spark, network):
    org, transformers, links = network
    early, late = TS(2024, 3, 1, 8, 5), TS(2024, 3, 1, 18, 50)
    rows = [reading("M1", early, p=5.0, multiplier=2.0), reading("M2", early, p=6.0), reading("M1", late, p=4.0), reading("M2", late, p=20.0),
            reading("M2", late, p=20.0), reading("M2", late + dt.timedelta(minutes=1), p=None), reading("M3", TS(2024, 3, 2), p=None)]
    out = NR.unit_peak_load(spark.createDataFrame(rows, METER), links, transformers, org, {"month": (D(2024, 3, 1), D(2024, 4, 1))})
    assert [tuple(r) for r in out.collect()] == [("month", "202403", "P", "3", 2, 24.0, TS(2024, 3, 1, 18, 45), 2, 30.0, 0.8)]


def test_alarmed_quarter_hours_form_runs(spark, network):
    _, transformers, links = network
    at = [TS(2024, 3, 1) + dt.timedelta(minutes=15 * i) for i in range(8)]
    high = (None, 240.0, 220.0)
    rows = [reading("M1", at[0], high), reading("M1", at[1], (236.0, 250.0, 1000 / 4)), reading("M1", at[1] + dt.timedelta(minutes=3), (250.0, 220.0, 220.0)),
            reading("M1", at[2]), reading("M1", at[3], high), reading("M2", at[0], amps=(10.0, 8.0, 10.0), p=54.0, q=72.0),
            reading("M2", at[1], amps=(None, 8.0, 10.0)), reading("M2", at[2], amps=(0.0, 0.0, 0.0), p=None)]
    alarms = [("transformer", "T1", "00110", D(2024, 3, 1)), ("transformer", "T3", "00111", D(2024, 3, 2)), ("transformer", "T3", "00130", D(2024, 3, 2)),
              ("feeder", "T2", "00110", D(2024, 3, 1)), ("transformer", "T9", "00110", D(2024, 3, 1))]
    alarms = spark.createDataFrame(alarms, "asset_kind string, asset_id string, code string, alarm_date date")
    out = NR.alarm_detection(spark.createDataFrame(rows, METER), links, transformers, alarms, "2024-03-01", "2024-03-03")
    assert sorted(tuple(r) for r in out.collect()) == [
        ("T1", D(2024, 3, 1), "00110", 2, 0.75, 250.0, at[1], 4, True),
        ("T2", D(2024, 3, 1), "00112", 1, 0.25, 20.0, at[0], 3, False),
        ("T2", D(2024, 3, 1), "00139", 1, 0.25, 90.0, at[0], 3, False),
        ("T3", D(2024, 3, 2), "00111", 0, 0.0, None, None, 0, True),
    ]


@pytest.mark.parametrize("kinds", [3, 20])
def test_transformers_of_one_course_share_a_group(spark, network, kinds):
    transformers = spark.range(60).selectExpr("concat('T', id) asset_id", *[f"cast(null as string) {c}" for c in network[1].columns[1:]])
    links = spark.range(60).selectExpr("'transformer' asset_kind", "concat('T', id) asset_id", "concat('M', id) metering_id")
    # made-up loads: a course with its peak at one hour, at sizes from 1 to 60; T59 lacks an hour
    rows = [reading(f"M{i}", TS(2024, 3, 1, h), p=(i + 1) * (1.0 + 5 * (h == i % kinds)))
            for i in range(60) for h in range(24) if (i, h) != (59, 23)]
    out = LS.load_shape_groups(spark.createDataFrame(rows, METER), links, transformers, groups=5).collect()
    assert len(out) == 59 and {r.group for r in out} == set(range(1, min(kinds, 5) + 1))
    sizes = {}
    for r in out:
        sizes[r.group] = sizes.get(r.group, 0) + 1
    assert all(sizes[r.group] == r.members for r in out) and sorted(sizes.values(), reverse=True) == [sizes[g] for g in sorted(sizes)]
    if kinds == 3:
        assert all(r.peak_hour == int(r.asset_id[1:]) % 3 and math.isclose(r.distance, 0, abs_tol=1e-9) for r in out)


def test_no_readings_give_no_groups(spark, network):
    _, transformers, links = network
    assert LS.load_shape_groups(spark.createDataFrame([], METER), links, transformers).count() == 0
