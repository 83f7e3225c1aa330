"""Stored reports of the subject jobs: resuming a backfill, late data and edge periods."""

import datetime as dt

from pyspark.sql import functions as F

from gridlens.operators import alarms as AL
from gridlens.operators import assets as A
from gridlens.plans import alarm_reports as AR
from gridlens.plans import folder_runs
from gridlens.plans import jobs as J
from gridlens.plans import ticket_trip_reports as TT
from gridlens.plans import unit_reports as UR
from gridlens.sources import store as ST
from gridlens.sources.tables import Tables

SUBJECTS, GRAINS = (J.TICKET, J.TRIP), ("week",)


def held(spark, root, report):
    rows = ST.read_store(spark, f"{root}/{report}")
    return [] if rows is None else sorted(map(str, rows.select(*sorted(rows.columns)).collect()))


def test_a_backfill_skips_what_another_run_finished(spark, small_dir, tmp_path):
    parts, whole = str(tmp_path / "parts"), str(tmp_path / "whole")
    run = lambda root, end: J.report_backfill(spark, small_dir, root, SUBJECTS, GRAINS, dt.date(2024, 3, 4), end).collect()
    run(parts, dt.date(2024, 3, 11))  # stopped after the first week
    resumed = {(r.report, r.period_key): r.status for r in run(parts, dt.date(2024, 3, 18))}
    assert resumed == {(n, w): s for n in ("ticket_summary", "trip_summary") for w, s in (("202410", "skipped"), ("202411", "done"))}
    run(whole, dt.date(2024, 3, 18))
    for report in ("ticket_summary", "trip_summary"):
        assert held(spark, parts, report) == held(spark, whole, report)


def test_late_days_rewrite_only_stored_periods_that_hold_them(spark, small_dir, tmp_path):
    root = str(tmp_path)
    J.ticket_job(spark, small_dir, root, "month", [dt.date(2024, 1, 1), dt.date(2024, 2, 1)])
    before = {k: run for _, k, run, _ in ST.current_runs(spark, f"{root}/ticket_summary")}
    done = J.late_data_rerun(spark, small_dir, root, [J.TICKET], [dt.date(2024, 2, 10), dt.date(2024, 5, 1)]).collect()
    assert [(r.grain, r.period_key) for r in done] == [("month", "202402")]
    after = {k: run for _, k, run, _ in ST.current_runs(spark, f"{root}/ticket_summary")}
    assert after["202401"] == before["202401"] and after["202402"] != before["202402"]
    t = Tables(spark, small_dir)
    fresh = TT.ticket_summary(t.tickets, t.org_units, "month", "2024-01-01", "2024-03-01")
    stored = ST.read_store(spark, f"{root}/ticket_summary").select(*fresh.columns)
    assert stored.exceptAll(fresh).count() == 0 and fresh.exceptAll(stored).count() == 0


def test_the_reliability_step_gives_one_row_for_each_period(spark, small_dir, tmp_path):
    months = [dt.date(2024, 1, 1), dt.date(2024, 2, 1)]
    rows = J.trip_job(spark, small_dir, str(tmp_path), "month", months).where("report = 'outage_update'").collect()
    assert [r.period_key for r in rows] == ["202401", "202402"] and all(r.rows > 0 for r in rows)
    written = J.read_outage_target(spark, J.outage_target(str(tmp_path))).where(F.col("written_at").isNotNull())
    assert written.count() == sum(r.rows for r in rows)


def test_jobs_run_over_the_days_of_all_their_tables(spark, tmp_path, monkeypatch):
    days = {
        "switch_events": ("ts timestamp_ntz", dt.datetime(2024, 3, 5, 7), dt.datetime(2024, 3, 8, 9)),
        "outages": ("period_start date", dt.date(2024, 3, 1), dt.date(2024, 3, 9)),
        "alarms": ("dt date, alarm_date date", dt.date(2024, 3, 4), dt.date(2024, 3, 6)),
        "feeder_readings": ("dt date", dt.date(2024, 3, 3), dt.date(2024, 3, 5)),
        "transformer_readings": ("dt date", dt.date(2024, 3, 5), dt.date(2024, 3, 7)),
        "tickets": ("stat_date date", dt.date(2024, 3, 5), dt.date(2024, 3, 10)),
    }
    for name, (schema, *ends) in days.items():
        spark.createDataFrame([(d,) * len(schema.split(",")) for d in ends], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    monkeypatch.setattr(folder_runs, "_job_chain", lambda spark, data_dir, subject, lo, hi, *grains: (lo.day, hi.day))
    monkeypatch.setattr(J, "report_backfill", lambda spark, data_dir, root, subjects, grains, lo, hi: (lo.day, hi.day))
    assert folder_runs.trip_reliability_job(spark, str(tmp_path)) == (1, 10)
    assert folder_runs.feeder_daily_job(spark, str(tmp_path)) == (3, 7)
    assert folder_runs.transformer_long_job(spark, str(tmp_path)) == (4, 8)
    assert folder_runs.report_backfill(spark, str(tmp_path)) == (1, 11)


def test_chosen_reports_in_two_runs_store_what_one_run_does(spark, small_dir, tmp_path):
    split, whole = str(tmp_path / "split"), str(tmp_path / "whole")
    day, week = [dt.date(2024, 3, 5)], [dt.date(2024, 3, 4)]
    run = lambda root, grain, starts, *numbers: J.selected_transformer_reports(spark, small_dir, root, grain, starts, *numbers).collect()
    for grain, starts in (("day", day), ("week", week)):
        first = run(split, grain, starts, (6, 4, 2, 2, 99))
        assert [r.number for r in first] == [2, 4, 6]
        rest = run(split, grain, starts, (7, 5, 3, 1))
        assert [r.number for r in rest] == [1, 3, 5, 7]
        at_once = run(whole, grain, starts)
        assert [r.number for r in at_once] == [1, 2, 4, 6, 3, 5, 7]
        assert sorted(first + rest) == sorted(at_once) and sum(r.rows for r in at_once) > 0
    for report in {r.report for r in at_once} | {"transformer_unit_alarms_city", "transformer_completeness_city"}:
        assert held(spark, split, report) == held(spark, whole, report)
    # stored unit alarms are those of the report over the same day
    t = Tables(spark, small_dir)
    spans = {"day": (day[0], dt.date(2024, 3, 6))}
    passed, _ = AR.alarm_quarantine(t.alarms, *spans["day"])
    registered = UR.transformer_population_lookup(t.transformers, t.meter_links, t.org_units, spans)
    fresh = UR.transformer_unit_alarms(AL.clean_alarms_spans(passed, A.TRANSFORMER, spans), t.org_units, registered, UR.CITY)
    stored = ST.read_store(spark, f"{whole}/transformer_unit_alarms_city", "day").select(*fresh.columns)
    assert stored.exceptAll(fresh).count() == 0 and fresh.exceptAll(stored).count() == 0


def test_unit_alarms_without_earlier_reports(spark, small_dir, tmp_path):
    day = [dt.date(2024, 3, 5)]
    alone = J.selected_transformer_reports(spark, small_dir, str(tmp_path), "day", day, [3]).collect()
    assert [(r.report, r.rows) for r in alone] == [("transformer_unit_alarms_city", 0)]
    J.selected_transformer_reports(spark, small_dir, str(tmp_path), "day", day, [2, 3]).collect()
    rows = ST.read_store(spark, f"{tmp_path}/transformer_unit_alarms_city").collect()
    assert rows and all(r.registered is None and r.share is None for r in rows)


def test_late_trips_reach_only_periods_that_read_them():
    late = [dt.date(2023, 8, 20)]
    assert J.affected_periods(late, "half", J.TRIP) == [dt.date(2023, 7, 1)]
    assert J.affected_periods(late, "year", J.TRIP) == [dt.date(2023, 1, 1)]
    assert J.affected_periods(late, "quarter", J.TRIP) == [dt.date(2023, 7, 1), dt.date(2023, 10, 1), dt.date(2024, 7, 1)]
    assert J.affected_periods(late, "quarter", J.TICKET) == [dt.date(2023, 7, 1)]


def test_checked_alarms_are_stored_in_one_table_or_the_other(spark, small_dir, tmp_path):
    alarms = Tables(spark, small_dir).alarms
    lo, hi = dt.date(2023, 7, 1), dt.date(2025, 1, 1)
    J.store_checked_alarms(alarms, str(tmp_path), lo, hi)
    loads, rejects = (ST.read_store(spark, str(tmp_path / n)) for n in (J.ALARM_LOADS, J.ALARM_REJECTS))
    assert rejects.where("size(failed_rules) = 0").count() == 0
    both = loads.select(*alarms.columns).unionAll(rejects.select(*alarms.columns))
    whole = alarms.where((F.col("asset_kind") == "transformer") & F.col("dt").between(lo, hi - dt.timedelta(days=1)))
    assert whole.count() > 0 and both.exceptAll(whole).count() == 0 and whole.exceptAll(both).count() == 0


def test_grains_of_one_pass_are_stored_at_once_and_as_alone(spark, small_dir, tmp_path):
    at_once, alone = str(tmp_path / "once"), str(tmp_path / "alone")
    lo, hi = dt.date(2024, 1, 1), dt.date(2024, 1, 15)
    grains = ("day", "week", "month")
    for subject in (J.FEEDER, J.TRANSFORMER):
        J.report_backfill(spark, small_dir, at_once, [subject], grains, lo, hi)
        for grain in grains:
            J.report_backfill(spark, small_dir, alone, [subject], [grain], lo, hi)
        for report in ("status_rollup", "alarms_rollup", "completeness_rollup", "unit_alarms_city", "alarm_breakdown"):
            name = f"{subject}_{report}"
            runs = {run for g, _, run, _ in ST.current_runs(spark, f"{at_once}/{name}") if g != "day"}
            assert len(runs) == 1, name
            assert held(spark, at_once, name) == held(spark, alone, name) != [], name


def test_completeness_of_a_period_sums_its_days_and_keeps_the_latest_populations(spark):
    columns = ("scope string, day date, period_key string, unit_id string, unit_name string, unit_level string, line_type string, "
               "area string, channel string, registered long, mapped long, reporting long, expected long, collected_devices long, "
               "collected_samples long")
    row = lambda scope, day, unit, name, line, n: (scope, dt.date(2024, 1, day), "", unit, name, "4", line, "a", "p", n, n, n, 96, 1, n)
    daily = spark.createDataFrame([
        row("city", 1, "u", "old", None, 5), row("city", 2, "u", "new", None, 3), row("city", 1, "gone", "x", "l", 9),
        row("crew", 1, "u", "crew", "l", 7),
    ], columns)
    out = UR.completeness_rollup(daily, {"week": (dt.date(2024, 1, 1), dt.date(2024, 1, 8)), "month": (dt.date(2024, 1, 1), dt.date(2024, 1, 2))},
                                 "line_type")
    found = sorted((r.grain, r.scope, r.unit_name, r.line_type, r.registered, r.expected, r.collected_samples) for r in out.collect())
    assert found == [(g, *rest) for g in ("month", "week") for rest in (("city", "new", None, 3, 192, 8), ("crew", "crew", "l", 7, 96, 7))]


def test_unit_reports_are_moved_before_groups_are_given_their_items(spark, small_dir, tmp_path, monkeypatch):
    moved, replace = {}, ST.replace_grains

    def counted(df, target, *args):
        moved[target.rsplit("/", 1)[1]] = df.count()
        return replace(df, target, *args)

    monkeypatch.setattr(ST, "replace_grains", counted)
    stored = {}
    for job in (J.feeder_job, J.transformer_job):
        for grain in ("day", "month"):
            stored |= {r.report: r.rows for r in job(spark, small_dir, str(tmp_path), grain, [dt.date(2024, 3, 1)]).collect()}
    channels = [r for r in stored if "completeness" in r]
    assert len(channels) == 6 and all(stored[r] == len(UR.CHANNELS) * moved[r] > 0 for r in channels)
    items = len(AL.unit_items(with_severity_items=True))
    assert all(stored[r] == items * moved[r] > 0 for r in ("feeder_unit_alarms_city", "feeder_unit_alarms_crew"))


def test_completeness_rollups_keep_groups_without_a_class(spark):
    rows = [("city", dt.date(2024, 3, d), "", "u", "n", "4", None, "1", ch, 5, 4, d, 96, d, 10 * d)
            for d in (1, 2) for ch in UR.CHANNELS]
    daily = spark.createDataFrame(rows, "scope string, day date, period_key string, unit_id string, unit_name string, unit_level string, "
                                  "line_type string, area string, channel string, registered long, mapped long, reporting long, "
                                  "expected long, collected_devices long, collected_samples long")
    month = UR.completeness_rollup(daily, {"month": None}, "line_type").collect()
    assert {r.channel for r in month} == set(UR.CHANNELS) and len(month) == len(UR.CHANNELS)
    assert {(r.line_type, r.reporting, r.expected, r.collected_devices, r.collected_samples) for r in month} == {(None, 2, 192, 3, 30)}
