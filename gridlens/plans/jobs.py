"""Subject jobs: compute a subject's reports for some periods and store them.

Every job takes the periods to (re)compute as lists of period starts, runs
each report once for all of them (grain and period are columns) and stores every
report in its own table under ``store_root``, replacing exactly those
periods (see ``gridlens.sources.store``).  Jobs of coarser grains read the
finer rows that earlier jobs stored, so jobs must run finer grains first;
``passes`` gives that order, with the grains that do not read each other together.

Each job returns one row per stored report and period: report, grain,
period_key, rows.
"""

from __future__ import annotations

import datetime as _dt
import os
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.functions.periods import (
    DAY, GRAINS, LONG_GRAINS, MONTH, QUARTER, SHORT_GRAINS, day_span, py_date, py_period_end, py_period_key,
    py_period_start, py_period_starts,
)
from gridlens.operators import alarms as AL
from gridlens.operators import assets as A
from gridlens.plans import alarm_reports as AR
from gridlens.plans import status_reports as SR
from gridlens.plans import ticket_trip_reports as TT
from gridlens.plans import unit_reports as UR
from gridlens.sources import store as ST
from gridlens.sources.tables import Tables

RESULT_SCHEMA = "report string, grain string, period_key string, rows bigint"
FEEDER, TRANSFORMER, TICKET, TRIP = "feeder", "transformer", "ticket", "trip"
SUBJECTS = (FEEDER, TRANSFORMER, TICKET, TRIP)


def _union(frames):
    return reduce(lambda a, b: a.unionByName(b), frames)


def side_by_side(tasks: list) -> list:
    """The results of several functions that run Spark jobs without reading each other's tables.

    Small reports leave most of a cluster idle, so they are submitted together.
    """
    with ThreadPoolExecutor(max_workers=max(len(tasks), 1)) as threads:
        return list(threads.map(lambda task: task(), tasks))


#: Grains whose reports are computed together: they read only what earlier passes stored.
PASSES = ((DAY,), SHORT_GRAINS, LONG_GRAINS)


def passes(periods: dict[str, list]) -> list[dict[str, list]]:
    """Periods to compute (grain -> period starts) split into passes, finer grains first."""
    split = [{g: periods[g] for g in grains if periods.get(g)} for grains in PASSES]
    return [p for p in split if p]


def _spans(periods: dict[str, list]) -> dict:
    return {g: (min(map(py_date, starts)), py_period_end(max(map(py_date, starts)), g)) for g, starts in periods.items()}


def _keys(periods: dict[str, list]) -> dict[str, list[str]]:
    return {g: [py_period_key(s, g) for s in starts] for g, starts in periods.items()}


def _store(
    spark: SparkSession, store_root: str, report: str, df: DataFrame, periods: dict[str, list],
    expand: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    def with_grain(rows: DataFrame) -> DataFrame:
        return rows if "grain" in rows.columns else rows.withColumn("grain", F.lit(DAY))

    written = ST.replace_grains(
        with_grain(df), os.path.join(store_root, report), _keys(periods), expand and (lambda rows: with_grain(expand(rows))))
    return written.select(F.lit(report).alias("report"), "grain", "period_key", "rows")


def _stored(spark, store_root, report, keys: dict[str, list[str]], empty: DataFrame) -> DataFrame:
    df = ST.read_grains(spark, os.path.join(store_root, report), keys)
    if df is None:
        return empty.limit(0)
    return df.select(*empty.columns)


# --- feeders -------------------------------------------------------------------------------------


def feeder_job(spark: SparkSession, data_dir: str, store_root: str, grain: str, starts: list) -> DataFrame:
    """Feeder reports of ``grain`` for the periods beginning on ``starts``."""
    return feeder_reports(spark, data_dir, store_root, {grain: starts} if starts else {})


def feeder_reports(spark: SparkSession, data_dir: str, store_root: str, periods: dict[str, list]) -> DataFrame:
    """Feeder reports for the period starts of one pass's grains."""
    t = Tables(spark, data_dir)
    if not periods:
        return spark.createDataFrame([], RESULT_SCHEMA)
    spans = _spans(periods)
    lo, hi = day_span(spans)
    long_pass = bool(set(periods) & set(LONG_GRAINS))

    def store(
        report: str, build: Callable[[], DataFrame], expand: Callable[[DataFrame], DataFrame] | None = None,
    ) -> Callable[[], DataFrame]:
        return lambda: _store(spark, store_root, report, build(), periods, expand)

    def completeness(scope: str) -> DataFrame:
        return UR.completeness_groups(
            A.FEEDER, scope, t.feeders, None, t.meter_links, t.org_units, t.feeder_readings, {DAY: (lo, hi)})

    def unit_alarms(scope: str) -> DataFrame:
        return UR.feeder_alarm_groups(t.feeders, t.org_units, t.meter_links, t.feeder_readings, t.alarms, scope, spans)

    out = [store(f"feeder_unit_alarms_{scope}", partial(unit_alarms, scope), UR.unit_alarm_items) for scope in (UR.CITY, UR.CREW)]
    out.append(store("feeder_alarm_breakdown", lambda: UR.alarm_breakdown(
        A.FEEDER, t.feeders, None, t.meter_links, t.org_units, t.alarms, spans)))
    if DAY in periods:
        out.append(store("feeder_status_daily", lambda: SR.feeder_status_daily(t.feeders, t.org_units, t.feeder_readings, lo, hi)))
        out.append(store("feeder_alarms_daily", lambda: AR.feeder_alarms_daily(t.feeders, t.alarms, lo, hi)))
        by_channel = partial(UR.completeness_day_rows, class_name="line_type")
        out += [store(f"feeder_completeness_{scope}", partial(completeness, scope), by_channel) for scope in (UR.CITY, UR.CREW)]
        return _union(side_by_side(out))

    day_keys, month_keys = (_keys({g: py_period_starts(g, lo, hi)}) for g in (DAY, MONTH))

    def status() -> DataFrame:
        none = SR.feeder_status_daily(t.feeders, t.org_units, t.feeder_readings, lo, lo)
        if not long_pass:
            return SR.rollup_feeder_status(_stored(spark, store_root, "feeder_status_daily", day_keys, none), spans)
        none = SR.rollup_feeder_status(none, {MONTH: None})
        return SR.long_feeder_status(_stored(spark, store_root, "feeder_status_rollup", month_keys, none), spans)

    def alarms() -> DataFrame:
        none = AR.feeder_alarms_daily(t.feeders, t.alarms, lo, lo)
        if not long_pass:
            return AR.rollup_alarms(_stored(spark, store_root, "feeder_alarms_daily", day_keys, none), spans)
        none = AR.rollup_alarms(none, {MONTH: None})
        return AR.long_alarms(_stored(spark, store_root, "feeder_alarms_rollup", month_keys, none), spans)

    def completeness_rollup() -> DataFrame:
        none = UR.feeder_completeness(t.feeders, t.org_units, t.meter_links, t.feeder_readings, UR.CITY, lo, lo)
        daily = [_stored(spark, store_root, f"feeder_completeness_{sc}", day_keys, none).withColumn("scope", F.lit(sc))
                 for sc in (UR.CITY, UR.CREW)]
        return UR.completeness_rollup_groups(_union(daily), spans, "line_type")

    suffix = "long" if long_pass else "rollup"
    out += [store(f"feeder_status_{suffix}", status), store(f"feeder_alarms_{suffix}", alarms),
            store("feeder_completeness_rollup", completeness_rollup, partial(UR.completeness_rollup_rows, class_name="line_type"))]
    return _union(side_by_side(out))


# --- transformers --------------------------------------------------------------------------------


#: Transformer reports by number, in the order in which they depend on each other.
STATUS, ALARMS, UNIT_ALARMS_CITY, COMPLETENESS_CITY, UNIT_ALARMS_CREW, COMPLETENESS_CREW, BREAKDOWN = range(1, 8)
TRANSFORMER_REPORTS = (STATUS, ALARMS, COMPLETENESS_CITY, COMPLETENESS_CREW, UNIT_ALARMS_CITY, UNIT_ALARMS_CREW, BREAKDOWN)
#: The counted alarm rows behind the alarm report of a period, which the unit summaries read.
ALARM_ROWS = "transformer_alarm_rows"


def transformer_job(spark: SparkSession, data_dir: str, store_root: str, grain: str, starts: list) -> DataFrame:
    """Transformer reports of ``grain`` for the periods beginning on ``starts``, in dependency order."""
    return transformer_reports(spark, data_dir, store_root, {grain: starts} if starts else {})


def transformer_reports(spark: SparkSession, data_dir: str, store_root: str, periods: dict[str, list]) -> DataFrame:
    """Transformer reports for the period starts of one pass's grains."""
    stored = _numbered_reports(spark, data_dir, store_root, periods, TRANSFORMER_REPORTS)
    # above a day both scopes of the completeness are one report
    return stored.groupBy("report", "grain", "period_key").agg(F.sum("rows").alias("rows"))


def selected_transformer_reports(
    spark: SparkSession, data_dir: str, store_root: str, grain: str, starts: list, numbers=TRANSFORMER_REPORTS,
) -> DataFrame:
    """Compute and store only the reports chosen by number; all others keep their stored rows.

    1 status, 2 alarms, 3 and 5 unit alarms of cities and crews, 4 and 6 completeness of cities and crews, 7 breakdown. They
    run in the order 1, 2, 4, 6, 3, 5, 7, however given; other numbers have no effect. Reports 3 and 5 read the alarm and
    completeness rows that are stored by then, from this or an earlier run: without alarms they are empty, without
    completeness they lack the registered assets. Returns number, report, grain, period_key and rows.
    """
    return _numbered_reports(spark, data_dir, store_root, {grain: starts} if starts else {}, numbers)


def _numbered_reports(spark: SparkSession, data_dir: str, store_root: str, periods: dict[str, list], numbers) -> DataFrame:
    t = Tables(spark, data_dir)
    chosen = [n for n in TRANSFORMER_REPORTS if n in set(numbers)]
    if not periods or not chosen:
        return spark.createDataFrame([], "number int, " + RESULT_SCHEMA)
    spans = _spans(periods)
    lo, hi = day_span(spans)
    daily_pass, long_pass = DAY in periods, bool(set(periods) & set(LONG_GRAINS))
    keys, day_keys = _keys(periods), _keys({DAY: py_period_starts(DAY, lo, hi)})
    month_keys = _keys({MONTH: py_period_starts(MONTH, lo, hi)})
    scopes = {COMPLETENESS_CITY: UR.CITY, COMPLETENESS_CREW: UR.CREW, UNIT_ALARMS_CITY: UR.CITY, UNIT_ALARMS_CREW: UR.CREW}
    suffix = "daily" if daily_pass else "long" if long_pass else "rollup"

    def store(report: str, df: DataFrame, expand: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
        return _store(spark, store_root, report, df, periods, expand)

    def read(report: str, of_keys: dict[str, list[str]], empty: DataFrame) -> DataFrame:
        return _stored(spark, store_root, report, of_keys, empty)

    def status() -> DataFrame:
        if daily_pass:
            df = SR.transformer_status_daily(t.transformers, t.meter_links, t.transformer_readings, lo, hi)
        else:
            none = SR.transformer_status_daily(t.transformers, t.meter_links, t.transformer_readings, lo, lo)
            if not long_pass:
                daily = read("transformer_status_daily", day_keys, none)
                df = SR.rollup_transformer_status(daily, t.transformers, t.meter_links, spans)
            else:
                none = SR.rollup_transformer_status(none, t.transformers, t.meter_links, {MONTH: None})
                monthly = read("transformer_status_rollup", month_keys, none)
                df = SR.long_transformer_status(monthly, t.transformers, t.meter_links, spans)
        return store(f"transformer_status_{suffix}", df)

    def alarms() -> DataFrame:
        passed, rejected = AR.alarm_quarantine(t.alarms, lo, hi)
        if daily_pass:
            rejected = rejected.withColumn("grain", F.lit(DAY)).withColumn("period_key", F.date_format("dt", "yyyyMMdd"))
            store(ALARM_REJECTS, rejected)
        store(ALARM_ROWS, AL.clean_alarms_spans(passed, A.TRANSFORMER, spans))
        if daily_pass:
            df = AR.transformer_alarms_from_clean(counted_alarms())
        else:
            none = AR.transformer_alarms_daily(t.alarms, lo, lo)
            if not long_pass:
                df = AR.rollup_transformer_alarms(read("transformer_alarms_daily", day_keys, none), t.transformers, spans)
            else:
                none = AR.rollup_transformer_alarms(none, t.transformers, {MONTH: None})
                monthly = read("transformer_alarms_rollup", month_keys, none)
                df = AR.long_transformer_alarms(monthly.drop(*AR.TRANSFORMER_REGISTRY_ATTRS), t.transformers, spans)
        return store(f"transformer_alarms_{suffix}", df)

    def counted_alarms() -> DataFrame:
        rows = ST.read_grains(spark, os.path.join(store_root, ALARM_ROWS), keys)
        return AL.clean_alarms_spans(t.alarms, A.TRANSFORMER, spans).limit(0) if rows is None else rows

    def no_completeness() -> DataFrame:
        return UR.transformer_completeness(t.transformers, t.org_units, t.meter_links, t.transformer_readings, UR.CITY, lo, lo)

    def completeness(scope: str) -> DataFrame:
        groups = UR.completeness_groups(
            A.TRANSFORMER, scope, None, t.transformers, t.meter_links, t.org_units, t.transformer_readings, {DAY: (lo, hi)})
        return store(f"transformer_completeness_{scope}", groups, partial(UR.completeness_day_rows, class_name="ownership"))

    def completeness_rollup() -> dict[int, DataFrame]:
        """The chosen scopes of the rollup, which share a table: a scope that is not chosen stays as it is."""
        report, numbers = "transformer_completeness_rollup", [n for n in (COMPLETENESS_CITY, COMPLETENESS_CREW) if n in chosen]
        if not numbers:
            return {}
        daily = _union([read(f"transformer_completeness_{scopes[n]}", day_keys, no_completeness()).withColumn("scope", F.lit(scopes[n]))
                        for n in numbers])
        other = ST.read_grains(spark, os.path.join(store_root, report), keys) if len(numbers) == 1 else None
        if other is None:
            store(report, UR.completeness_rollup_groups(daily, spans, "ownership"),
                  partial(UR.completeness_rollup_rows, class_name="ownership"))
        else:
            rows = UR.completeness_rollup(daily, spans, "ownership")
            store(report, rows.unionByName(other.where(F.col("scope") != scopes[numbers[0]]).select(*rows.columns)))
        stored = ST.read_grains(spark, os.path.join(store_root, report), keys)
        counts = {} if stored is None else {
            (r["scope"], r["grain"], r["period_key"]): r["count"] for r in stored.groupBy("scope", "grain", "period_key").count().collect()}
        return {
            n: ST.small_table(spark, [(n, report, g, k, counts.get((scopes[n], g, k), 0)) for g, ks in keys.items() for k in ks],
                              "number int, " + RESULT_SCHEMA)
            for n in numbers
        }

    def unit_alarms(scope: str) -> DataFrame:
        columns = ["scope", "grain", "period_key", "unit_id", "ownership", "area", "registered"]
        if daily_pass:
            registered = _union([
                read(f"transformer_completeness_{sc}", keys, no_completeness()).withColumns({"scope": F.lit(sc), "grain": F.lit(DAY)})
                .select(*columns) for sc in (UR.CITY, UR.CREW)
            ])
        else:
            rollup = ST.read_grains(spark, os.path.join(store_root, "transformer_completeness_rollup"), keys)
            registered = spark.createDataFrame([], "scope string, grain string, period_key string, unit_id string, ownership string, "
                                               "area string, registered bigint") if rollup is None else rollup.select(*columns)
        return store(f"transformer_unit_alarms_{scope}", UR.transformer_unit_alarms(counted_alarms(), t.org_units, registered, scope))

    def breakdown() -> DataFrame:
        return store("transformer_alarm_breakdown", UR.alarm_breakdown(
            A.TRANSFORMER, None, t.transformers, t.meter_links, t.org_units, t.alarms, spans))

    steps = {STATUS: status, ALARMS: alarms, BREAKDOWN: breakdown}
    steps |= {n: (lambda s=scopes[n]: completeness(s)) for n in (COMPLETENESS_CITY, COMPLETENESS_CREW)}
    steps |= {n: (lambda s=scopes[n]: unit_alarms(s)) for n in (UNIT_ALARMS_CITY, UNIT_ALARMS_CREW)}

    def run(n: int) -> dict[int, DataFrame]:
        return {n: steps[n]().select(F.lit(n).alias("number"), "report", "grain", "period_key", "rows")} if n in chosen else {}

    # unit summaries read what the others store; above a day both completeness scopes share a table
    facts = [partial(run, STATUS), partial(run, ALARMS), partial(run, BREAKDOWN)]
    facts += [partial(run, COMPLETENESS_CITY), partial(run, COMPLETENESS_CREW)] if daily_pass else [completeness_rollup]
    done = side_by_side(facts) + side_by_side([partial(run, UNIT_ALARMS_CITY), partial(run, UNIT_ALARMS_CREW)])
    by_number = {n: df for found in done for n, df in found.items()}
    return _union([by_number[n] for n in chosen])


# --- tickets, trips and reliability -------------------------------------------------------------------


def ticket_job(spark: SparkSession, data_dir: str, store_root: str, grain: str, starts: list) -> DataFrame:
    """Ticket summary of ``grain`` for the periods beginning on ``starts``."""
    return ticket_reports(spark, data_dir, store_root, {grain: starts} if starts else {})


def ticket_reports(spark: SparkSession, data_dir: str, store_root: str, periods: dict[str, list]) -> DataFrame:
    """Ticket summary for the period starts of some grains."""
    t = Tables(spark, data_dir)
    if not periods:
        return spark.createDataFrame([], RESULT_SCHEMA)
    summaries = [TT.ticket_summary(t.tickets, t.org_units, g, lo, hi) for g, (lo, hi) in _spans(periods).items()]
    return _store(spark, store_root, "ticket_summary", _union(summaries), periods)


OUTAGE_KEYS = ["unit_id", "area", "scope", "outage_grain", "period_start"]


def outage_target(store_root: str) -> str:
    return os.path.join(store_root, "outages")


def read_outage_target(spark: SparkSession, target: str) -> DataFrame | None:
    df = ST.read_store(spark, target, ST.ALL, [ST.ALL])
    if df is None:
        return None
    return df.drop("grain", "period_key").withColumnRenamed("outage_grain", "grain")


def store_outage_target(df: DataFrame, target: str) -> DataFrame:
    """Store a full copy of the outage rows (with rate, cumulative, written_at) as one period."""
    rows = df.withColumnRenamed("grain", "outage_grain").withColumn("grain", F.lit(ST.ALL)).withColumn(
        "period_key", F.lit(ST.ALL))
    return ST.replace_periods(rows, target, ST.ALL, [ST.ALL])


ALARM_LOADS, ALARM_REJECTS = "alarm_loads", "alarm_rejects"


def store_checked_alarms(alarms: DataFrame, store_root: str, start, end) -> None:
    """Store the transformer alarms of the days in ``[start, end)``: those to load, and those rejected with the rules they fail."""
    days = _keys({DAY: py_period_starts(DAY, start, end)})[DAY]
    for name, rows in zip((ALARM_LOADS, ALARM_REJECTS), AR.alarm_quarantine(alarms, start, end), strict=True):
        rows = rows.withColumn("grain", F.lit(DAY)).withColumn("period_key", F.date_format("dt", "yyyyMMdd"))
        ST.replace_periods(rows, os.path.join(store_root, name), DAY, days)


def update_outages(spark: SparkSession, target: str, updates: DataFrame, written_at: _dt.datetime) -> dict:
    """Set rate, cumulative and written_at on the stored outage rows matching ``updates``.

    Matching is on unit, area, scope, grain and period start; every matching
    row (repeats included) is updated, no row is inserted or removed.  The
    target is read whole and the new version staged before it becomes current.
    Returns the number of rows updated by period start.
    """
    current = read_outage_target(spark, target)
    if current is None:
        raise ValueError(f"no stored outage rows at {target}")
    cur = current.withColumnRenamed("grain", "outage_grain")
    upd = updates.select(
        "unit_id", "area", "scope", F.col("grain").alias("outage_grain"), "period_start",
        F.col("rate").alias("_rate"), F.col("cumulative").alias("_cum"), F.lit(True).alias("_hit"),
    ).dropDuplicates(OUTAGE_KEYS)
    joined = cur.join(upd, OUTAGE_KEYS, "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    new = joined.select(
        "unit_id", "area", "scope", "outage_grain", "period_start", "planned", "unplanned", "fault",
        F.when(hit, F.col("_rate")).otherwise(F.col("rate")).alias("rate"),
        F.when(hit, F.col("_cum")).otherwise(F.col("cumulative")).alias("cumulative"),
        F.when(hit, F.lit(written_at).cast("timestamp_ntz")).otherwise(F.col("written_at")).alias("written_at"),
        hit.alias("_hit"),
    )
    staged = ST.replace_periods(
        new.drop("_hit").withColumn("grain", F.lit(ST.ALL)).withColumn("period_key", F.lit(ST.ALL)),
        target, ST.ALL, [ST.ALL],
    )
    staged.collect()
    after = read_outage_target(spark, target)
    matched = after.join(
        upd.withColumnRenamed("outage_grain", "grain"), ["unit_id", "area", "scope", "grain", "period_start"], "left_semi"
    )
    return {r["period_start"]: r["count"] for r in matched.groupBy("period_start").count().collect()}


def write_reliability(spark: SparkSession, outages: DataFrame, store_root: str, rel: DataFrame, written_at: _dt.datetime) -> dict:
    """Write supply reliability onto the stored outage rows, which the first call copies from ``outages``."""
    target = outage_target(store_root)
    if read_outage_target(spark, target) is None:
        store_outage_target(
            outages.withColumn("rate", F.lit(None).cast("double"))
            .withColumn("cumulative", F.lit(None).cast("double"))
            .withColumn("written_at", F.lit(None).cast("timestamp_ntz")),
            target,
        )
    return update_outages(spark, target, rel, written_at)


def trip_job(
    spark: SparkSession, data_dir: str, store_root: str, grain: str, starts: list,
    reliability_starts: list | None = None,
) -> DataFrame:
    """Trip summary of ``grain`` for ``starts``; for day and month also supply
    reliability for ``reliability_starts`` (default ``starts``) written back onto
    the stored outage rows."""
    reliability = None if reliability_starts is None else {grain: reliability_starts}
    return trip_reports(spark, data_dir, store_root, {grain: starts} if starts else {}, reliability)


def trip_reports(
    spark: SparkSession, data_dir: str, store_root: str, periods: dict[str, list], reliability: dict[str, list] | None = None,
) -> DataFrame:
    """Trip summary for the period starts of some grains, and supply reliability (see ``trip_job``)."""
    t = Tables(spark, data_dir)
    if not periods:
        return spark.createDataFrame([], RESULT_SCHEMA)
    written_at = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    out = [_store(spark, store_root, "trip_summary",
                  TT.trip_summary_spans(t.switch_events, t.switch_tags, t.switches, t.feeders, t.org_units, _spans(periods)),
                  periods)]
    for grain, starts in (periods if reliability is None else reliability).items():
        if grain in (DAY, MONTH) and starts:
            (lo, hi), = _spans({grain: starts}).values()
            rel = TT.supply_reliability(t.outages, t.transformers, t.org_units, grain, lo, hi)
            updated = write_reliability(spark, t.outages, store_root, rel, written_at)
            out.append(ST.small_table(
                spark, [("outage_update", grain, py_period_key(s, grain), updated.get(py_date(s), 0)) for s in starts], RESULT_SCHEMA))
    return _union(out)


#: Per subject, the function that stores its reports for the period starts of one pass.
JOBS = {FEEDER: feeder_reports, TRANSFORMER: transformer_reports, TICKET: ticket_reports, TRIP: trip_reports}


# --- scheduling, backfill and late data ----------------------------------------------------------------


def default_period(subject: str, grain: str, run_date) -> _dt.date:
    """Start of the period a scheduled run of ``subject`` at ``grain`` computes on ``run_date``.

    Daily tickets and trips: the day before.  Daily feeders, transformers and
    reliability: two days before.  Coarser transformer runs: the period
    holding the day two days before (possibly unfinished).  Other coarser
    runs: the last full period ending before the run date.
    """
    r = py_date(run_date)
    if grain == DAY:
        return r - _dt.timedelta(days=1 if subject in (TICKET, TRIP) else 2)
    if subject == TRANSFORMER:
        return py_period_start(r - _dt.timedelta(days=2), grain)
    return py_period_start(py_period_start(r, grain) - _dt.timedelta(days=1), grain)


def scheduled_refresh(
    spark: SparkSession, data_dir: str, store_root: str, run_date, subjects=SUBJECTS, grains=GRAINS,
) -> DataFrame:
    """Run the requested subject jobs for their default periods, finer grains first."""

    def run(subject: str) -> list[DataFrame]:
        out = []
        for periods in passes({g: [default_period(subject, g, run_date)] for g in grains}):
            if subject == TRIP:
                rel = periods | ({DAY: [py_date(run_date) - _dt.timedelta(days=2)]} if DAY in periods else {})
                out.append(trip_reports(spark, data_dir, store_root, periods, rel))
            else:
                out.append(JOBS[subject](spark, data_dir, store_root, periods))
        return out

    out = sum(side_by_side([partial(run, s) for s in subjects]), [])
    return _union(out) if out else spark.createDataFrame([], RESULT_SCHEMA)


BACKFILL_LOG = "_backfill_log"


def report_backfill(
    spark: SparkSession, data_dir: str, store_root: str, subjects, grains, start, end,
) -> DataFrame:
    """Compute and store every report of ``subjects`` at ``grains`` for periods beginning in ``[start, end)``.

    Finished grains and periods are recorded in a log table of each subject
    after each job, so a re-run after a stop skips them and redoes the rest.
    Returns report, grain, period_key, rows and status ('done' or 'skipped').
    """

    def run(subject: str) -> list[DataFrame]:
        out = []
        log_dir = os.path.join(store_root, BACKFILL_LOG, subject)
        for periods in passes({g: py_period_starts(g, start, end) for g in grains}):
            prior = ST.read_grains(spark, log_dir, _keys(periods))
            if prior is not None:
                finished = {(r["grain"], r["period_key"]) for r in prior.select("grain", "period_key").distinct().collect()}
                periods = {g: [s for s in starts if (g, py_period_key(s, g)) not in finished] for g, starts in periods.items()}
                periods = {g: starts for g, starts in periods.items() if starts}
                out.append(prior.select("report", "grain", "period_key", "rows", F.lit("skipped").alias("status")))
            if not periods:
                continue
            res = JOBS[subject](spark, data_dir, store_root, periods).where(F.col("report") != "outage_update")
            res = ST.small_table(spark, [tuple(r) for r in res.collect()], RESULT_SCHEMA)
            ST.replace_grains(res, log_dir, _keys(periods))
            out.append(res.withColumn("status", F.lit("done")))
        return out

    out = sum(side_by_side([partial(run, s) for s in subjects]), [])
    if not out:
        return spark.createDataFrame([], RESULT_SCHEMA + ", status string")
    return _union(out).select("report", "grain", "period_key", "rows", "status")


def affected_periods(changed_days, grain: str, subject: str) -> list[_dt.date]:
    """Period starts of ``grain`` holding a changed day.

    For trips also the rest of the year, whose year-to-date reads them, and for months and quarters the next period
    and the same one a year later, whose ratios do.
    """
    days = sorted({py_date(d) for d in changed_days})
    starts = {py_period_start(d, grain) for d in days}
    if subject == TRIP:
        extra = set()
        for s in starts:
            cur = py_period_end(s, grain)
            while cur.year == s.year:
                extra.add(cur)
                cur = py_period_end(cur, grain)
            if grain in (MONTH, QUARTER):
                extra.add(py_period_end(s, grain))
                extra.add(py_date(f"{s.year + 1}-{s.month:02d}-01"))
        starts |= extra
    return sorted(starts)


#: A report that the subject's job stores at every grain.
ALWAYS_STORED = {
    FEEDER: "feeder_alarm_breakdown", TRANSFORMER: "transformer_alarm_breakdown", TICKET: "ticket_summary", TRIP: "trip_summary",
}


def late_data_rerun(
    spark: SparkSession, data_dir: str, store_root: str, subjects, changed_days,
) -> DataFrame:
    """Recompute every stored period of every grain that holds a changed day, finer grains first."""

    def run(subject: str) -> list[DataFrame]:
        out = []
        stored = {(g, k) for g, k, _, _ in ST.current_runs(spark, os.path.join(store_root, ALWAYS_STORED[subject]))}
        affected = {g: [s for s in affected_periods(changed_days, g, subject) if (g, py_period_key(s, g)) in stored] for g in GRAINS}
        for periods in passes(affected):
            out.append(JOBS[subject](spark, data_dir, store_root, periods))
        return out

    out = sum(side_by_side([partial(run, s) for s in subjects]), [])
    return _union(out) if out else spark.createDataFrame([], RESULT_SCHEMA)
