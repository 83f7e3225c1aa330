"""Per-asset alarm reports: per asset, period and alarm code, the worst
severity, total duration and occurrences, compensation counters and, for
coarser grains, the number of alarm days.

    alarms --(dt filter at the scan, kind and date rule, dedupe)--> clean rows
           --(explode code + family, aggregate)--> day rows
           --(merge per code; counters per child, then per asset)--> week/month rows
           --(same merge over months)--> quarter/half/year rows
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.functions.periods import DAY, LONG_GRAINS, MONTH, SHORT_GRAINS, day_span, stamp_grains
from gridlens.operators import alarms as AL
from gridlens.operators import assets as A

PERIOD_KEYS = ["grain", "period_key", "period_start"]
DAILY_MEASURES = (
    "min_severity", "duration", "occurrences", "under_comp", "over_comp", "low_points", "high_points",
)
MERGED_MEASURES = (
    "min_severity", "duration", "occurrences", "alarm_days", "under_comp", "over_comp", "low_points",
    "high_points",
)
TRANSFORMER_REGISTRY_ATTRS = ("city_id", "crew_id", "rural_flag", "ownership_code", "rating")


def _check(grain, allowed):
    if grain not in allowed:
        raise ValueError(f"grain must be one of {allowed}, got {grain!r}")


def feeder_alarms_daily(feeders: DataFrame, alarms: DataFrame, start, end) -> DataFrame:
    """Per registered feeder, day in ``[start, end)`` and code."""
    clean = AL.clean_alarms(alarms, A.FEEDER, DAY, start, end)
    clean = clean.join(A.feeder_registry(feeders).select("asset_id").distinct(), "asset_id", "left_semi")
    summary = AL.day_summary(clean.withColumnRenamed("alarm_date", "day"), ["asset_id", "day", "period_key"])
    return summary.select("asset_id", "day", "period_key", "code", *DAILY_MEASURES)


def rollup_alarms(daily: DataFrame, spans: dict) -> DataFrame:
    """Merge per-code day rows into the periods of ``spans`` (grain -> range or None)."""
    stamped = stamp_grains(daily.drop("period_key"), "day", spans)
    merged = AL.merge_alarm_rows(stamped, ["asset_id", *PERIOD_KEYS], child="day")
    return merged.select("asset_id", *PERIOD_KEYS, "code", *MERGED_MEASURES)


def long_alarms(monthly: DataFrame, spans: dict) -> DataFrame:
    """Merge per-code month rows into quarters, halves or years (months compared as dates)."""
    rows = monthly.drop("grain", "period_key").withColumnRenamed("period_start", "month_start")
    stamped = stamp_grains(rows, "month_start", spans)
    merged = AL.merge_alarm_rows(stamped, ["asset_id", *PERIOD_KEYS], child="month_start", days_col="alarm_days")
    return merged.select("asset_id", *PERIOD_KEYS, "code", *MERGED_MEASURES)


def _checked(spans: dict, allowed) -> dict:
    for g in spans:
        _check(g, allowed)
    return spans


def feeder_alarms_rollups(feeders: DataFrame, alarms: DataFrame, spans: dict) -> DataFrame:
    """Feeder alarm summaries of weeks and/or months, from day rows computed once."""
    lo, hi = day_span(_checked(spans, SHORT_GRAINS))
    return rollup_alarms(feeder_alarms_daily(feeders, alarms, lo, hi), spans)


def feeder_alarms_longs(feeders: DataFrame, alarms: DataFrame, spans: dict) -> DataFrame:
    """Feeder alarm summaries of quarters, halves and/or years, from month rows."""
    lo, hi = day_span(_checked(spans, LONG_GRAINS))
    return long_alarms(feeder_alarms_rollups(feeders, alarms, {MONTH: (lo, hi)}), spans)


def feeder_alarms_rollup(feeders: DataFrame, alarms: DataFrame, grain: str, start, end) -> DataFrame:
    return feeder_alarms_rollups(feeders, alarms, {grain: (start, end)})


def feeder_alarms_long(feeders: DataFrame, alarms: DataFrame, grain: str, start, end) -> DataFrame:
    return feeder_alarms_longs(feeders, alarms, {grain: (start, end)})


def transformer_alarms_daily(alarms: DataFrame, start, end) -> DataFrame:
    """Per transformer, day in ``[start, end)`` and code; attributes from the alarm rows."""
    clean = AL.clean_alarms(alarms, A.TRANSFORMER, DAY, start, end)
    return transformer_alarms_from_clean(clean)


def transformer_alarms_from_clean(clean: DataFrame) -> DataFrame:
    """Day summary of already selected, deduplicated transformer alarm rows."""
    summary = AL.day_summary(
        clean.withColumnRenamed("alarm_date", "day"), ["asset_id", "day", "period_key"],
        attrs=AL.TRANSFORMER_ALARM_ATTRS,
    )
    return summary.select(
        "asset_id", "day", "period_key", "code", *AL.TRANSFORMER_ALARM_ATTRS, *DAILY_MEASURES
    )


def _with_registry(merged: DataFrame, transformers: DataFrame) -> DataFrame:
    reg = A.transformer_assets(transformers).select("asset_id", *TRANSFORMER_REGISTRY_ATTRS)
    return merged.join(reg, "asset_id", "inner").select(
        "asset_id", *PERIOD_KEYS, "code", *TRANSFORMER_REGISTRY_ATTRS, *MERGED_MEASURES
    )


def rollup_transformer_alarms(daily: DataFrame, transformers: DataFrame, spans: dict) -> DataFrame:
    return _with_registry(rollup_alarms(daily, spans), transformers)


def long_transformer_alarms(monthly: DataFrame, transformers: DataFrame, spans: dict) -> DataFrame:
    return _with_registry(long_alarms(monthly, spans), transformers)


def transformer_alarms_rollups(alarms: DataFrame, transformers: DataFrame, spans: dict) -> DataFrame:
    """Transformer alarm summaries of weeks and/or months for registered transformers."""
    lo, hi = day_span(_checked(spans, SHORT_GRAINS))
    return rollup_transformer_alarms(transformer_alarms_daily(alarms, lo, hi), transformers, spans)


def transformer_alarms_longs(alarms: DataFrame, transformers: DataFrame, spans: dict) -> DataFrame:
    """Transformer alarm summaries of quarters, halves and/or years from month rows."""
    lo, hi = day_span(_checked(spans, LONG_GRAINS))
    monthly = rollup_alarms(transformer_alarms_daily(alarms, lo, hi), {MONTH: (lo, hi)})
    return long_transformer_alarms(monthly, transformers, spans)


def transformer_alarms_rollup(alarms: DataFrame, transformers: DataFrame, grain: str, start, end) -> DataFrame:
    return transformer_alarms_rollups(alarms, transformers, {grain: (start, end)})


def transformer_alarms_long(alarms: DataFrame, transformers: DataFrame, grain: str, start, end) -> DataFrame:
    return transformer_alarms_longs(alarms, transformers, {grain: (start, end)})


def clean_alarm_rows(alarms: DataFrame, spans: dict) -> DataFrame:
    """Counted alarm rows of both kinds for the periods of ``spans``, identical rows once."""
    both = AL.clean_alarms_spans(alarms, A.FEEDER, spans).unionByName(
        AL.clean_alarms_spans(alarms, A.TRANSFORMER, spans)
    )
    return both.select("grain", "period_key", *AL.ALARM_COLUMNS)


def alarm_quarantine(alarms: DataFrame, start, end, rules=None) -> tuple[DataFrame, DataFrame]:
    """Daily transformer alarm rows with ``dt`` in ``[start, end)`` split into (passing, rejected)."""
    from gridlens.functions.periods import in_span

    rows = alarms.where(in_span("dt", start, end) & (F.col("asset_kind") == A.TRANSFORMER))
    return AL.quarantine(rows.select(*AL.ALARM_COLUMNS), rules)
