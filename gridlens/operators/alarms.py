"""Alarm selection, deduplication and per-code summaries.

Alarms arrive already detected, one row per asset, code and day.  Summaries
are kept *long* (one row per asset, period and code) and merged by plain
``min``/``sum``/``max`` aggregates, so every merge is partial on the map side
and a few assets that carry most alarms do not skew a reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlens.functions.periods import day_span, period_start_any, stamp_grains
from gridlens.sources.tables import scan_period

# The 17 base alarm codes, in code order.
BASE_CODES = (
    "00110", "00111", "00112", "00115", "00116", "00118",
    "00130", "00131", "00132", "00133", "00134", "00135",
    "00136", "00137", "00138", "00139", "0013A",
)
# Any-phase families: each per-phase code also counts under its family.
FAMILIES = {
    "0013R": ("00130", "00131", "00132"),  # overload on phase A, B, C
    "0013S": ("00133", "00134", "00135"),  # heavy load on phase A, B, C
    "0013T": ("00136", "00137", "00138"),  # light load on phase A, B, C
}
SUMMARY_CODES = BASE_CODES + tuple(FAMILIES)
# Codes with their own columns in the unit summaries.
UNIT_CODES = (
    "00110", "00111", "00112", "00115", "00116", "00118",
    "00130", "00131", "00132", "00133", "00134", "00135", "00139", "0013A",
)
VOLTAGE_GROUP = ("00110", "00111", "00118")
LOAD_GROUP = (
    "00130", "00131", "00132", "00133", "00134", "00135", "00136", "00137", "00138", "00139", "0013A",
)
SEVERITIES = ("1", "2", "3", "4")

ALARM_COLUMNS = (
    "asset_kind", "asset_id", "code", "severity", "alarm_date", "dt", "duration", "occurrences",
    "under_comp", "over_comp", "low_points", "high_points", "unit_id", "unit_level", "crew_id",
    "area", "ownership",
)
COUNTERS = ("under_comp", "over_comp", "low_points", "high_points")
TRANSFORMER_ALARM_ATTRS = ("unit_id", "unit_level", "crew_id", "area", "ownership")
ALL_CODES = ""  # pseudo code of the per-asset row that spans every code


def family_of(code) -> Column:
    c = F.col(code) if isinstance(code, str) else code
    expr = None
    for fam, members in FAMILIES.items():
        cond = c.isin(*members)
        expr = F.when(cond, F.lit(fam)) if expr is None else expr.when(cond, F.lit(fam))
    return expr


def clean_alarms_spans(alarms: DataFrame, kind: str, spans: dict) -> DataFrame:
    """Alarm rows of ``kind`` that count for the periods of ``spans`` (grain -> ``[start, end)``).

    Feeders: ``alarm_date`` and ``dt`` both fall in the same period.
    Transformers: ``alarm_date`` equals ``dt``.  Identical rows are kept once
    (deduplicated before the grains are stamped, so the shuffle carries each
    raw row once).  Adds ``grain``, ``period_key`` and ``period_start`` of
    ``alarm_date``.
    """
    lo, hi = day_span(spans)
    rows = scan_period(alarms, "dt", lo, hi).where(F.col("asset_kind") == kind)
    rows = scan_period(rows, "alarm_date", lo, hi)
    if kind == "transformer":
        rows = rows.where(F.col("alarm_date") == F.col("dt"))
    stamped = stamp_grains(rows.select(*ALARM_COLUMNS).distinct(), "alarm_date", spans)
    if kind != "transformer":
        stamped = stamped.where(period_start_any("dt") == F.col("period_start"))
    return stamped


def clean_alarms(alarms: DataFrame, kind: str, grain: str, start, end) -> DataFrame:
    """Counted alarm rows of ``kind`` for periods of ``grain`` beginning in ``[start, end)``."""
    return clean_alarms_spans(alarms, kind, {grain: (start, end)})


def day_summary(clean: DataFrame, keys: list[str], attrs: tuple[str, ...] = ()) -> DataFrame:
    """Per ``keys`` and code: worst severity, total duration and occurrences,
    plus the four compensation counters over all of the keys' rows.

    Per-phase codes also count under their family; unknown codes count only in
    the counters.  Columns in ``attrs`` get the smallest non-NULL value over
    all rows of the keys.
    """
    exploded = clean.withColumn(
        "item", F.explode(F.array_compact(F.array(F.col("code"), family_of("code"), F.lit(ALL_CODES))))
    )
    per_code = exploded.groupBy(*keys, "item").agg(
        F.min("severity").alias("min_severity"),
        F.sum("duration").alias("duration"),
        F.sum("occurrences").alias("occurrences"),
        F.max("under_comp").alias("c_under"),
        F.max("over_comp").alias("c_over"),
        F.sum("low_points").alias("c_low"),
        F.sum("high_points").alias("c_high"),
        *[F.min(a).alias(f"a_{a}") for a in attrs],
    )
    totals = per_code.where(F.col("item") == ALL_CODES).select(
        *keys,
        F.col("c_under").alias("under_comp"), F.col("c_over").alias("over_comp"),
        F.col("c_low").alias("low_points"), F.col("c_high").alias("high_points"),
        *[F.col(f"a_{a}").alias(a) for a in attrs],
    )
    codes = per_code.where(F.col("item").isin(*SUMMARY_CODES)).select(
        *keys, F.col("item").alias("code"), "min_severity", "duration", "occurrences"
    )
    return codes.join(totals, keys, "inner")


def merge_alarm_rows(rows: DataFrame, keys: list[str], child: str, days_col: str | None = None) -> DataFrame:
    """Merge per-code summary rows of child periods (days or months) into ``keys``.

    ``alarm_days`` counts child rows with non-NULL occurrences (or sums the
    children's ``days_col``).  Counters repeat on every code row of a child,
    so they are first reduced per child and then merged: maxima for the
    compensation counters, sums for the point counts.
    """
    if days_col is None:
        days = F.when(F.count("occurrences") > 0, F.count("occurrences"))
    else:
        days = F.sum(days_col)
    per_code = rows.groupBy(*keys, "code").agg(
        F.min("min_severity").alias("min_severity"),
        F.sum("duration").alias("duration"),
        F.sum("occurrences").alias("occurrences"),
        days.cast("long").alias("alarm_days"),
    )
    per_child = rows.groupBy(*keys, child).agg(*[F.max(c).alias(c) for c in COUNTERS])
    per_asset = per_child.groupBy(*keys).agg(
        F.max("under_comp").alias("under_comp"),
        F.max("over_comp").alias("over_comp"),
        F.sum("low_points").alias("low_points"),
        F.sum("high_points").alias("high_points"),
    )
    return per_code.join(per_asset, keys, "inner")


# --- validation --------------------------------------------------------------------------


def default_rules() -> list[tuple[str, Column]]:
    """Validation rules as (name, condition that marks a row as failing), in check order."""
    sev = F.col("severity")
    dur = F.col("duration")
    return [
        ("code", F.col("code").isNull() | ~F.col("code").isin(*BASE_CODES)),
        ("severity", sev.isNull() | ~sev.isin(*SEVERITIES)),
        ("duration", dur.isNull() | (dur < 0)),
    ]


def with_failed_rules(df: DataFrame, rules: list[tuple[str, Column]] | None = None) -> DataFrame:
    """Adds ``failed_rules``: names of the rules each row breaks, in rule order."""
    rules = default_rules() if rules is None else rules
    flags = [F.when(F.coalesce(cond, F.lit(True)), F.lit(name)) for name, cond in rules]
    return df.withColumn("failed_rules", F.array_compact(F.array(*flags)))


def quarantine(df: DataFrame, rules: list[tuple[str, Column]] | None = None) -> tuple[DataFrame, DataFrame]:
    """Split rows into (passing rows, rejected rows with ``failed_rules``); none lost, none in both."""
    flagged = with_failed_rules(df, rules)
    ok = flagged.where(F.size("failed_rules") == 0).drop("failed_rules")
    bad = flagged.where(F.size("failed_rules") > 0)
    return ok, bad


def items_of(code: Column, severity: Column, with_severity_items: bool) -> Column:
    """Unit-summary items an alarm row counts under: its code (if it has a column),
    'voltage' and 'load' groups, and 'load_<severity>' when asked."""
    parts = [
        F.when(code.isin(*UNIT_CODES), code),
        F.when(code.isin(*VOLTAGE_GROUP), F.lit("voltage")),
        F.when(code.isin(*LOAD_GROUP), F.lit("load")),
    ]
    if with_severity_items:
        parts.append(
            F.when(code.isin(*LOAD_GROUP) & severity.isin(*SEVERITIES), F.concat(F.lit("load_"), severity))
        )
    return F.array_compact(F.array(*parts))


def unit_items(with_severity_items: bool) -> list[str]:
    items = list(UNIT_CODES) + ["voltage", "load"]
    if with_severity_items:
        items += [f"load_{s}" for s in SEVERITIES]
    return items


def is_code_item(item: Column) -> Column:
    return item.isin(*UNIT_CODES)
