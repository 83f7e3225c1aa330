"""Reports run over every period found in a data folder.

Each function here takes ``(spark, data_dir)``, reads the input tables of the
folder, finds the days its facts cover and runs one report over all of them,
at every grain the report supports (the grain is part of each result key, so
grains stack into one result).  They are the entry points for scheduled
full recomputation and for checking a report against an independent query
over the same tables.
"""

from __future__ import annotations

import datetime as _dt
import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.functions.periods import (
    DAY, GRAINS, LONG_GRAINS, MONTH, QUARTER, SHORT_GRAINS, day_span, py_period_end, py_period_key,
    py_period_start, py_period_starts,
)
from gridlens.functions.periods import period_calendar as calendar

from gridlens.operators import alarms as AL
from gridlens.operators import assets as A
from gridlens.plans import alarm_reports as AR
from gridlens.plans import jobs as J
from gridlens.plans import load_shapes as LS
from gridlens.plans import network_reports as NR
from gridlens.plans import registry_reports as RR
from gridlens.plans import status_reports as SR
from gridlens.plans import telemetry_reports as TR
from gridlens.plans import ticket_trip_reports as TT
from gridlens.plans import unit_reports as UR
from gridlens.sources import store as ST
from gridlens.sources.tables import Tables, day_range

COARSE_GRAINS = GRAINS[1:]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


# --- status -------------------------------------------------------------------------------


def feeder_status_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    lo, hi = day_range(t.feeder_readings, "dt")
    return SR.feeder_status_daily(t.feeders, t.org_units, t.feeder_readings, lo, hi)


def feeder_status_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    lo, hi = day_range(t.feeder_readings, "dt")
    return SR.feeder_status_rollups(t.feeders, t.org_units, t.feeder_readings, _spans(SHORT_GRAINS, lo, hi))


def feeder_status_long(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    lo, hi = day_range(t.feeder_readings, "dt")
    return SR.feeder_status_longs(t.feeders, t.org_units, t.feeder_readings, _spans(LONG_GRAINS, lo, hi))


def transformer_status_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    lo, hi = day_range(t.transformer_readings, "dt")
    return SR.transformer_status_daily(t.transformers, t.meter_links, t.transformer_readings, lo, hi)


def transformer_status_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    lo, hi = day_range(t.transformer_readings, "dt")
    return SR.transformer_status_rollups(t.transformers, t.meter_links, t.transformer_readings, _spans(SHORT_GRAINS, lo, hi))


def transformer_status_long(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    lo, hi = day_range(t.transformer_readings, "dt")
    return SR.transformer_status_longs(t.transformers, t.meter_links, t.transformer_readings, _spans(LONG_GRAINS, lo, hi))


def _first(grain: str, lo):
    """Start of the period of ``grain`` holding the first data day, so it is covered whole."""
    return py_period_start(lo, grain)


def _spans(grains, lo, hi) -> dict:
    """Per grain, the periods from the one holding the first data day up to the last data day."""
    return {g: (_first(g, lo), hi) for g in grains}


# --- per-asset alarms ----------------------------------------------------------------------


def _alarm_days(t: Tables):
    return day_range(t.alarms, "dt", "alarm_date")


def feeder_alarms_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    lo, hi = _alarm_days(t)
    return AR.feeder_alarms_daily(t.feeders, t.alarms, lo, hi)


def feeder_alarms_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    lo, hi = _alarm_days(t)
    return AR.feeder_alarms_rollups(t.feeders, t.alarms, _spans(SHORT_GRAINS, lo, hi))


def feeder_alarms_long(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    lo, hi = _alarm_days(t)
    return AR.feeder_alarms_longs(t.feeders, t.alarms, _spans(LONG_GRAINS, lo, hi))


def transformer_alarms_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    lo, hi = _alarm_days(t)
    return AR.transformer_alarms_daily(t.alarms, lo, hi)


def transformer_alarms_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    lo, hi = _alarm_days(t)
    return AR.transformer_alarms_rollups(t.alarms, t.transformers, _spans(SHORT_GRAINS, lo, hi))


def transformer_alarms_long(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    lo, hi = _alarm_days(t)
    return AR.transformer_alarms_longs(t.alarms, t.transformers, _spans(LONG_GRAINS, lo, hi))


def clean_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    lo, hi = _alarm_days(t)
    return AR.clean_alarm_rows(t.alarms, _spans(GRAINS, lo, hi))


def alarm_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transformer alarms stored by day, those to load apart from the rejected ones, which are returned with the rules they fail."""
    t = Tables(spark, data_dir)
    days = _alarm_days(t)
    root = _fresh_store(spark)
    J.store_checked_alarms(t.alarms, root, *days)
    _, rejected = AR.alarm_quarantine(t.alarms, *days)
    stored = ST.read_store(spark, os.path.join(root, J.ALARM_REJECTS), DAY)
    return rejected if stored is None else stored.select(*rejected.columns)


# --- tickets, trips and reliability ---------------------------------------------------------


def repair_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    return TT.repair_durations(Tables(spark, data_dir).tickets)


def ticket_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    lo, hi = day_range(t.tickets, "stat_date")
    return _union([TT.ticket_summary(t.tickets, t.org_units, g, _first(g, lo), hi) for g in GRAINS])


def _trip_days(t: Tables):
    return day_range(t.switch_events, "ts")


def untagged_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    lo, hi = _trip_days(t)
    return TT.untagged_trips_spans(t.switch_events, t.switch_tags, _spans(GRAINS, lo, hi)).drop("period_start")


def enriched_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    lo, hi = _trip_days(t)
    return TT.enriched_trips_spans(t.switch_events, t.switch_tags, t.switches, t.feeders, _spans(GRAINS, lo, hi)).drop(
        "period_start"
    )


def trip_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    lo, hi = _trip_days(t)
    return TT.trip_summary_spans(t.switch_events, t.switch_tags, t.switches, t.feeders, t.org_units,
                                 _spans(GRAINS, lo, hi))


def trip_year_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    lo, hi = _trip_days(t)
    return TT.trip_year_to_date(t.switch_events, t.switch_tags, t.switches, t.feeders, _first(MONTH, lo), hi)


def trip_period_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    lo, hi = _trip_days(t)
    return _union([
        TT.trip_period_ratios(t.switch_events, t.switch_tags, t.switches, t.feeders, g, _first(g, lo), hi)
        for g in (MONTH, QUARTER)
    ])


def device_population(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return TT.device_population(t.transformers, t.org_units)


def supply_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reliability of every day and month with outage hours, written onto a stored copy of the outage rows too."""
    t = Tables(spark, data_dir)
    frames = []
    for g in (DAY, MONTH):
        lo, hi = day_range(t.outages.where(F.col("grain") == g), "period_start")
        frames.append(TT.supply_reliability(t.outages, t.transformers, t.org_units, g, _first(g, lo), hi))
    reliability = _union(frames)
    J.write_reliability(spark, t.outages, _fresh_store(spark), reliability, _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None))
    return reliability


# --- registries, crosswalk and calendar -------------------------------------------------------


def period_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    return RR.period_assignment(Tables(spark, data_dir).tickets)


def asset_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return A.asset_classes(t.feeders, t.transformers)


def readings_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return RR.readings_normalized(t.feeder_readings, t.transformer_readings)


def feeder_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return A.feeder_profile(t.feeders, t.org_units)


def transformer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return A.transformer_profile(t.transformers, t.meter_links, t.org_units)


def transformer_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.transformer_registry(Tables(spark, data_dir).transformers)


def resolved_transformer_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return SR.resolved_transformer_readings(t.transformer_readings, t.meter_links, t.transformers)


def asset_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    lo1, hi1 = day_range(t.feeder_readings, "dt")
    lo2, hi2 = day_range(t.transformer_readings, "dt")
    lo, hi = min(lo1, lo2), max(hi1, hi2)
    return _union([
        RR.asset_coverage(t.feeders, t.transformers, t.meter_links, t.feeder_readings, t.transformer_readings,
                          g, _first(g, lo), hi)
        for g in GRAINS
    ])


# --- completeness, unit alarm summaries and breakdowns -----------------------------------------


def _feeder_days(t: Tables):
    return day_range(t.feeder_readings, "dt")


def _transformer_days(t: Tables):
    return day_range(t.transformer_readings, "dt")


def feeder_completeness_city(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    lo, hi = _feeder_days(t)
    return UR.feeder_completeness(t.feeders, t.org_units, t.meter_links, t.feeder_readings, UR.CITY, lo, hi)


def feeder_completeness_crew(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    lo, hi = _feeder_days(t)
    return UR.feeder_completeness(t.feeders, t.org_units, t.meter_links, t.feeder_readings, UR.CREW, lo, hi)


def transformer_completeness_city(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    lo, hi = _transformer_days(t)
    return UR.transformer_completeness(t.transformers, t.org_units, t.meter_links, t.transformer_readings, UR.CITY, lo, hi)


def transformer_completeness_crew(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    lo, hi = _transformer_days(t)
    return UR.transformer_completeness(t.transformers, t.org_units, t.meter_links, t.transformer_readings, UR.CREW, lo, hi)


def feeder_completeness_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    lo, hi = _feeder_days(t)
    return UR.completeness_rollup_from_readings(
        A.FEEDER, t.feeders, None, t.meter_links, t.org_units, t.feeder_readings, _spans(COARSE_GRAINS, lo, hi)
    )


def transformer_completeness_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    lo, hi = _transformer_days(t)
    return UR.completeness_rollup_from_readings(
        A.TRANSFORMER, None, t.transformers, t.meter_links, t.org_units, t.transformer_readings,
        _spans(COARSE_GRAINS, lo, hi),
    )


def completeness_direct(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    flo, fhi = _feeder_days(t)
    tlo, thi = _transformer_days(t)
    scopes = (UR.CITY, UR.CREW)
    f = UR.completeness_report(A.FEEDER, scopes, t.feeders, None, t.meter_links, t.org_units, t.feeder_readings,
                               _spans(GRAINS, flo, fhi))
    tr = UR.completeness_report(A.TRANSFORMER, scopes, None, t.transformers, t.meter_links, t.org_units,
                                t.transformer_readings, _spans(GRAINS, tlo, thi))
    cols = [
        "scope", "grain", "period_key", "unit_id", "unit_name", "unit_level", "class_value", "area", "channel",
        "registered", "mapped", "reporting", "expected", "collected_devices", "collected_samples",
    ]
    return f.select(F.lit(A.FEEDER).alias("asset_kind"), *cols).unionByName(
        tr.select(F.lit(A.TRANSFORMER).alias("asset_kind"), *cols)
    )


def feeder_unit_alarms_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return _feeder_unit_alarms(spark, data_dir, UR.CITY)


def feeder_unit_alarms_crew(spark: SparkSession, data_dir: str) -> DataFrame:
    return _feeder_unit_alarms(spark, data_dir, UR.CREW)


def _feeder_unit_alarms(spark, data_dir, scope):
    t = Tables(spark, data_dir)
    lo, hi = _alarm_days(t)
    return UR.feeder_unit_alarms(t.feeders, t.org_units, t.meter_links, t.feeder_readings, t.alarms, scope,
                                 _spans(GRAINS, lo, hi))


def transformer_unit_alarms_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return _transformer_unit_alarms(spark, data_dir, UR.CITY)


def transformer_unit_alarms_crew(spark: SparkSession, data_dir: str) -> DataFrame:
    return _transformer_unit_alarms(spark, data_dir, UR.CREW)


def _transformer_unit_alarms(spark, data_dir, scope):
    t = Tables(spark, data_dir)
    lo, hi = _alarm_days(t)
    spans = _spans(GRAINS, lo, hi)
    clean = AL.clean_alarms_spans(t.alarms, A.TRANSFORMER, spans)
    reg = UR.transformer_population_lookup(t.transformers, t.meter_links, t.org_units, spans)
    return UR.transformer_unit_alarms(clean, t.org_units, reg, scope)


def feeder_alarm_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    lo, hi = _alarm_days(t)
    return UR.alarm_breakdown(A.FEEDER, t.feeders, None, t.meter_links, t.org_units, t.alarms, _spans(GRAINS, lo, hi))


def transformer_alarm_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    lo, hi = _alarm_days(t)
    return UR.alarm_breakdown(A.TRANSFORMER, None, t.transformers, t.meter_links, t.org_units, t.alarms,
                              _spans(GRAINS, lo, hi))


# --- telemetry: silences, losses, means and left-out rows -----------------------------------------


def _reading_days(t: Tables):
    return _range_over(t, {"feeder_readings": ["dt"], "transformer_readings": ["dt"]})


def telemetry_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return TR.telemetry_silences(t.feeders, t.transformers, t.meter_links, t.feeder_readings, t.transformer_readings,
                                 *_reading_days(t))


def feeder_line_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    lo, hi = day_range(t.feeder_readings, "ts")
    return TR.feeder_line_loss(t.feeders, t.meter_links, t.feeder_readings, t.transformer_readings, _spans(GRAINS, lo, hi))


def weighted_load_means(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return TR.weighted_load_means(t.feeders, t.org_units, t.feeder_readings, t.transformers, t.meter_links,
                                  t.transformer_readings, _spans(COARSE_GRAINS, *_reading_days(t)))


def excluded_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    days = {"feeder_readings": ["dt"], "transformer_readings": ["dt"], "alarms": ["dt"], "switch_events": ["ts"]}
    return TR.excluded_facts(t.feeder_readings, t.transformer_readings, t.alarms, t.switch_events, t.switch_tags, t.switches,
                             t.feeders, t.transformers, t.meter_links, t.org_units, *_range_over(t, days))


def period_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """The calendar of all periods that the tickets' statistics days lie in."""
    return calendar(Tables(spark, data_dir).tickets, "stat_date")


# --- operating and planning the network -----------------------------------------------------------


def interruption_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    lo, hi = _trip_days(t)
    return NR.interruption_hours(t.switch_events, t.switch_tags, t.switches, t.transformers, t.meter_links, t.org_units,
                                 _first(MONTH, lo), hi)


def unit_peak_load(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    lo, hi = day_range(t.transformer_readings, "ts")
    return NR.unit_peak_load(t.transformer_readings, t.meter_links, t.transformers, t.org_units, _spans(GRAINS, lo, hi))


def load_shape_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return LS.load_shape_groups(t.transformer_readings, t.meter_links, t.transformers)


def alarm_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    days = _range_over(t, {"transformer_readings": ["ts"], "alarms": ["alarm_date"]})
    return NR.alarm_detection(t.transformer_readings, t.meter_links, t.transformers, t.alarms, *days)


def unit_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """The overview of every month with breaker events, tickets or alarms."""
    t = Tables(spark, data_dir)
    lo, hi = _range_over(t, {"switch_events": ["ts"], "tickets": ["stat_date"], "alarms": ["dt", "alarm_date"]})
    return NR.unit_scorecard(t.org_units, t.transformers, t.switches, t.switch_events, t.switch_tags, t.tickets, t.outages,
                             t.feeders, t.meter_links, t.feeder_readings, t.alarms, _first(MONTH, lo), hi)


# --- subject jobs over every period of the data ----------------------------------------------------


def _fresh_store(spark: SparkSession) -> str:
    """A new, empty report store under the session's shared work folder."""
    return os.path.join(ST.work_root(spark), "stores", ST.new_run_id())


def _all_starts(grain: str, lo, hi) -> list:
    return py_period_starts(grain, _first(grain, lo), hi)


#: The fact tables that the jobs of each subject read, with their day columns.
FACT_DAYS = {
    J.FEEDER: {"feeder_readings": ["dt"], "alarms": ["dt", "alarm_date"]},
    J.TRANSFORMER: {"transformer_readings": ["dt"], "alarms": ["dt", "alarm_date"]},
    J.TICKET: {"tickets": ["stat_date"]},
    J.TRIP: {"switch_events": ["ts"], "outages": ["period_start"]},
}


def _job_days(t: Tables, *subjects: str):
    """``[first, last + 1)`` over all fact tables that the subjects' jobs read."""
    return _range_over(t, {name: cols for s in subjects for name, cols in FACT_DAYS[s].items()})


def _range_over(t: Tables, tables: dict):
    """``[first, last + 1)`` over the day columns of several tables."""
    ranges = [day_range(getattr(t, name), *cols) for name, cols in tables.items()]
    filled = [(lo, hi) for lo, hi in ranges if lo < hi] or ranges
    return min(lo for lo, _ in filled), max(hi for _, hi in filled)


def _job_chain(spark, data_dir, subject, lo, hi, grains, keep):
    root = _fresh_store(spark)
    out = []
    # coarser periods may begin before the first data day and end after the last: they need all their days
    first, last = day_span(_spans(grains, lo, hi))
    for periods in J.passes({g: _all_starts(g, lo, hi) if g in keep else _all_starts(g, first, last) for g in grains}):
        rows = J.JOBS[subject](spark, data_dir, root, periods).collect()
        out.append(ST.small_table(spark, [tuple(r) for r in rows if r["grain"] in keep], J.RESULT_SCHEMA))
    return _union(out)


def feeder_daily_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    lo, hi = _job_days(t, J.FEEDER)
    return _job_chain(spark, data_dir, J.FEEDER, lo, hi, [DAY], {DAY})


def feeder_rollup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    lo, hi = _job_days(t, J.FEEDER)
    return _job_chain(spark, data_dir, J.FEEDER, lo, hi, [DAY, *SHORT_GRAINS], set(SHORT_GRAINS))


def feeder_long_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    lo, hi = _job_days(t, J.FEEDER)
    return _job_chain(spark, data_dir, J.FEEDER, lo, hi, [DAY, MONTH, *LONG_GRAINS], set(LONG_GRAINS))


def transformer_daily_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    lo, hi = _job_days(t, J.TRANSFORMER)
    return _job_chain(spark, data_dir, J.TRANSFORMER, lo, hi, [DAY], {DAY})


def transformer_rollup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    lo, hi = _job_days(t, J.TRANSFORMER)
    return _job_chain(spark, data_dir, J.TRANSFORMER, lo, hi, [DAY, *SHORT_GRAINS], set(SHORT_GRAINS))


def transformer_long_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    lo, hi = _job_days(t, J.TRANSFORMER)
    return _job_chain(spark, data_dir, J.TRANSFORMER, lo, hi, [DAY, MONTH, *LONG_GRAINS], set(LONG_GRAINS))


def selected_report_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every transformer report of the last month with readings or alarms, chosen by number, on top of its stored days."""
    t = Tables(spark, data_dir)
    _, hi = _job_days(t, J.TRANSFORMER)
    month = py_period_start(hi - _dt.timedelta(days=1), MONTH)
    root = _fresh_store(spark)
    J.transformer_job(spark, data_dir, root, DAY, _all_starts(DAY, month, py_period_end(month, MONTH)))
    return J.selected_transformer_reports(spark, data_dir, root, MONTH, [month])


def ticket_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    lo, hi = day_range(t.tickets, "stat_date")
    return _job_chain(spark, data_dir, J.TICKET, lo, hi, GRAINS, set(GRAINS))


def trip_reliability_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    lo, hi = _job_days(t, J.TRIP)
    return _job_chain(spark, data_dir, J.TRIP, lo, hi, GRAINS, set(GRAINS))


def period_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticket summaries of every grain and period stored twice into one table; returns what it holds."""
    t = Tables(spark, data_dir)
    lo, hi = day_range(t.tickets, "stat_date")
    root = _fresh_store(spark)
    for _ in range(2):
        for g in GRAINS:
            J.ticket_job(spark, data_dir, root, g, _all_starts(g, lo, hi)).collect()
    return ST.stored_periods(spark, os.path.join(root, "ticket_summary"))


def scheduled_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every subject and grain run as a scheduler would two days after the last alarm day."""
    t = Tables(spark, data_dir)
    _, hi = _alarm_days(t)
    run_date = hi + _dt.timedelta(days=1)
    root = _fresh_store(spark)

    def fill(subject: str) -> None:
        # earlier runs have left the days and months that the coarser reports merge
        starts = {g: J.default_period(subject, g, run_date) for g in COARSE_GRAINS}
        first, last = min(starts.values()), max(py_period_end(s, g) for g, s in starts.items())
        for periods in J.passes({g: _all_starts(g, first, last) for g in (DAY, MONTH)}):
            J.JOBS[subject](spark, data_dir, root, periods)

    J.side_by_side([lambda s=s: fill(s) for s in (J.FEEDER, J.TRANSFORMER)])
    return J.scheduled_refresh(spark, data_dir, root, run_date)


def report_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every subject at every grain over the whole data."""
    t = Tables(spark, data_dir)
    lo, hi = _job_days(t, *J.SUBJECTS)
    root = _fresh_store(spark)
    return J.report_backfill(spark, data_dir, root, J.SUBJECTS, GRAINS, lo, hi)


def late_data_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the periods holding days that received late alarm rows (filed after their alarm day)."""
    t = Tables(spark, data_dir)
    late = [r["dt"] for r in t.alarms.where(F.col("dt") > F.col("alarm_date")).select("dt").distinct().collect()]
    lo, hi = _job_days(t, *J.SUBJECTS)
    root = _fresh_store(spark)
    J.report_backfill(spark, data_dir, root, J.SUBJECTS, GRAINS, lo, hi)
    return J.late_data_rerun(spark, data_dir, root, J.SUBJECTS, late)


def partition_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alarms stored partitioned by dt into a new folder, then audited day by day."""
    from gridlens.sources.audit import audit_partitions, store_by_day

    t = Tables(spark, data_dir)
    lo, hi = day_range(t.alarms, "dt")
    folder = os.path.join(ST.work_root(spark), "audits", ST.new_run_id())
    store_by_day(t.alarms, folder)
    return audit_partitions(spark, folder, lo, hi)


# --- streams --------------------------------------------------------------------------------------


def alarm_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alarms laid out as day folders, ingested as a file stream; returns the accepted table."""
    from gridlens.sources.audit import store_by_day
    from gridlens.streaming import ingest as IN

    t = Tables(spark, data_dir)
    base = os.path.join(ST.work_root(spark), "streams", ST.new_run_id())
    source = os.path.join(base, "source")
    store_by_day(t.alarms.select(*IN.ALARM_SCHEMA.fieldNames()), source)
    q = IN.alarm_ingest(spark, source, os.path.join(base, "accepted"), os.path.join(base, "errors"),
                        os.path.join(base, "checkpoint"))
    q.awaitTermination()
    out = IN.accepted_alarms(spark, os.path.join(base, "accepted"))
    return out if out is not None else spark.createDataFrame([], IN.ALARM_SCHEMA)


def telemetry_stream_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transformer readings laid out as day folders, streamed into daily transformer status."""
    from gridlens.sources.audit import store_by_day
    from gridlens.streaming import ingest as IN

    t = Tables(spark, data_dir)
    base = os.path.join(ST.work_root(spark), "streams", ST.new_run_id())
    source = os.path.join(base, "source")
    store_by_day(t.transformer_readings.select(*IN.READING_SCHEMA.fieldNames()), source)
    q = IN.telemetry_status(spark, source, os.path.join(base, "out"), os.path.join(base, "checkpoint"),
                            t.transformers, t.meter_links)
    q.awaitTermination()
    status = IN.stored_status(spark, os.path.join(base, "out"))
    cols = SR.transformer_status_daily(t.transformers, t.meter_links, t.transformer_readings, "2000-01-01",
                                       "2000-01-01").columns
    if status is None:
        return SR.transformer_status_daily(t.transformers, t.meter_links, t.transformer_readings, "2000-01-01",
                                           "2000-01-01")
    return status.select(*cols)


# --- relational database source and sink -------------------------------------------------------------

# in-process embedded database bundled with Spark; each run gets its own in-memory database
_EMBEDDED_DRIVER = "org.apache.derby.jdbc.EmbeddedDriver"
_EMBEDDED_TEXT = None  # keep the dialect's text type


def _embedded_options() -> dict:
    return {"url": f"jdbc:derby:memory:gridlens_{ST.new_run_id().replace('-', '_')};create=true",
            "driver": _EMBEDDED_DRIVER}


def jdbc_source_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickets loaded into an in-process database and read back for their whole date range."""
    from gridlens.sources import jdbc

    t = Tables(spark, data_dir)
    lo, hi = day_range(t.tickets, "stat_date")
    opts = _embedded_options()
    jdbc.load_table(t.tickets, opts, "tickets", string_type=_EMBEDDED_TEXT)
    rows = jdbc.read_range(spark, opts, "tickets", "stat_date", lo, hi, partitions=4)
    return rows.select(*t.tickets.columns)


def jdbc_report_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticket summaries of every grain stored in an in-process database table, then read back."""
    from gridlens.sources import jdbc

    t = Tables(spark, data_dir)
    lo, hi = day_range(t.tickets, "stat_date")
    opts = _embedded_options()
    for g in GRAINS:
        starts = _all_starts(g, lo, hi)
        summary = TT.ticket_summary(t.tickets, t.org_units, g, starts[0], hi)
        jdbc.replace_periods(summary, opts, "ticket_summary", g, [py_period_key(s, g) for s in starts],
                             string_type=_EMBEDDED_TEXT)
    schema = TT.ticket_summary(t.tickets, t.org_units, DAY, lo, lo).schema
    stored = jdbc.read_table(spark, opts, "ticket_summary")
    return stored.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
