"""Status reports: per asset and period, load extremes with times, mean load,
load factor, load rate against rating and sample counts.

Plan shape (the same for both asset kinds):

    readings --(dt filter at the scan)--> per device-day partial aggregates
             --(transformers: join crosswalk)--> per asset-day partials
             --(join registry profile)--> daily report rows
             --(stamp period, merge)--> week/month rows --(merge)--> quarter/half/year rows

Facts are reduced before any dimension join, and the period is a column, so a
single job computes one day or backfills years.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.functions.periods import (
    DAY, LONG_GRAINS, MONTH, SHORT_GRAINS, day_span, period_days_any, period_key, period_key_any, period_list,
    period_months_any, py_date, stamp_grains,
)
from gridlens.operators import assets as A
from gridlens.operators import status as S
from gridlens.sources.tables import scan_period

FEEDER_ATTRS = ("city_id", "crew_id", "crew_name", "rural_flag", "line_type", "rating")
TRANSFORMER_ATTRS = (
    "metering_id", "unit_id", "feeder_id", "city_id", "crew_id", "rural_flag", "ownership_code",
    "rating", "ct_ratio", "pt_ratio",
)
PERIOD_KEYS = ["grain", "period_key", "period_start"]


def _check_grain(grain: str, allowed) -> None:
    if grain not in allowed:
        raise ValueError(f"grain must be one of {allowed}, got {grain!r}")


def _days(start, end) -> tuple[_dt.date, _dt.date]:
    return py_date(start), py_date(end)


# --- feeders ----------------------------------------------------------------------------


def _feeder_day_stats(feeder_readings: DataFrame, lo, hi) -> DataFrame:
    """Per feeder and day with readings, their partial aggregates."""
    readings = S.normalize_feeder_readings(scan_period(feeder_readings, "dt", lo, hi))
    return S.reading_stats(readings, ["device_id", "dt"]).withColumnRenamed(
        "device_id", "asset_id"
    ).withColumnRenamed("dt", "day")


def feeder_status_daily(
    feeders: DataFrame, org_units: DataFrame, feeder_readings: DataFrame, start, end
) -> DataFrame:
    """Per feeder with a known crew and per day in ``[start, end)``, silent days included."""
    lo, hi = _days(start, end)
    profile = A.feeder_profile(feeders, org_units)
    stats = _feeder_day_stats(feeder_readings, lo, hi)
    if hi > lo:
        days = F.sequence(F.lit(lo), F.lit(hi - _dt.timedelta(days=1)))
    else:
        days = F.array().cast("array<date>")
    # the asset-by-day spine is generated per registry row, not by a cross join
    spine = profile.select("asset_id", *FEEDER_ATTRS, F.explode(days).alias("day"))
    joined = spine.join(stats, ["asset_id", "day"], "left")
    return joined.select(
        "asset_id", "day", period_key("day", DAY).alias("period_key"), *FEEDER_ATTRS,
        *S.finish_status("rating"),
    )


def _month_rows(monthly: DataFrame) -> DataFrame:
    return monthly.drop("grain", "period_key").withColumnRenamed("period_start", "month_start")


def rollup_feeder_status(daily: DataFrame, spans: dict) -> DataFrame:
    """Merge feeder day rows into the periods of ``spans`` (grain -> range or None);
    attributes from the latest day.  Silent days are only counted."""
    keys = ["asset_id", *PERIOD_KEYS]
    stamped = stamp_grains(daily.drop("period_key"), "day", spans)
    latest = F.max(F.struct("day", *FEEDER_ATTRS)).alias("latest")
    periods = stamped.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_days"), latest)
    merged = S.merge_status(stamped.where(F.col("expected_samples").isNotNull()), keys)
    return S.blank_partial(periods.join(merged, keys, "left"), F.col("n_days")).select(
        *keys, *[F.col("latest")[c].alias(c) for c in FEEDER_ATTRS], *S.MEASURE_COLUMNS)


def long_feeder_status(monthly: DataFrame, spans: dict, strict: bool = True) -> DataFrame:
    """Merge feeder month rows into quarters, halves or years (months compared as dates)."""
    stamped = stamp_grains(_month_rows(monthly), "month_start", spans)
    merged = S.merge_status(
        stamped, ["asset_id", *PERIOD_KEYS], strict=strict, latest=FEEDER_ATTRS,
        order_col="month_start",
    )
    return merged.select("asset_id", *PERIOD_KEYS, *FEEDER_ATTRS, *S.MEASURE_COLUMNS)


def _reported_periods(profile: DataFrame, feeder_readings: DataFrame, spans: dict) -> DataFrame:
    """Merged status of the periods of ``spans`` in which a feeder of the profile sent readings."""
    stats = _feeder_day_stats(feeder_readings, *day_span(spans))
    days = stats.join(profile.select("asset_id", "rating"), "asset_id").select("asset_id", "day", *S.finish_status("rating"))
    return S.blank_partial(S.merge_status(stamp_grains(days, "day", spans), ["asset_id", *PERIOD_KEYS]), period_days_any())


def _with_silent_periods(merged: DataFrame, profile: DataFrame, spans: dict) -> DataFrame:
    """A row for every feeder of the profile and period of ``spans``, with the feeder's attributes."""
    periods = profile.select("asset_id", *FEEDER_ATTRS, F.inline(period_list(spans))).withColumn("period_key", period_key_any())
    return periods.join(merged, ["asset_id", *PERIOD_KEYS], "left").select(
        "asset_id", *PERIOD_KEYS, *FEEDER_ATTRS, *S.MEASURE_COLUMNS)


def feeder_status_rollups(
    feeders: DataFrame, org_units: DataFrame, feeder_readings: DataFrame, spans: dict
) -> DataFrame:
    """Feeder status of weeks and/or months; ``spans`` maps each grain to its ``[start, end)``.

    The rows of days with readings are computed once for all grains and expanded per grain.
    """
    for g in spans:
        _check_grain(g, SHORT_GRAINS)
    profile = A.feeder_profile(feeders, org_units)
    return _with_silent_periods(_reported_periods(profile, feeder_readings, spans), profile, spans)


def feeder_status_longs(
    feeders: DataFrame, org_units: DataFrame, feeder_readings: DataFrame, spans: dict
) -> DataFrame:
    """Feeder status of quarters, halves and/or years from the month rows of the same span."""
    for g in spans:
        _check_grain(g, LONG_GRAINS)
    profile = A.feeder_profile(feeders, org_units)
    months = _month_rows(_reported_periods(profile, feeder_readings, {MONTH: day_span(spans)})).drop("n_merged")
    merged = S.merge_status(stamp_grains(months, "month_start", spans), ["asset_id", *PERIOD_KEYS])
    return _with_silent_periods(S.blank_partial(merged, period_months_any()), profile, spans)


def feeder_status_rollup(
    feeders: DataFrame, org_units: DataFrame, feeder_readings: DataFrame, grain: str, start, end
) -> DataFrame:
    """Per feeder and week or month beginning in ``[start, end)``."""
    return feeder_status_rollups(feeders, org_units, feeder_readings, {grain: (start, end)})


def feeder_status_long(
    feeders: DataFrame, org_units: DataFrame, feeder_readings: DataFrame, grain: str, start, end
) -> DataFrame:
    """Per feeder and quarter, half or year beginning in ``[start, end)``."""
    return feeder_status_longs(feeders, org_units, feeder_readings, {grain: (start, end)})


# --- transformers -----------------------------------------------------------------------


def transformer_status_profile(transformers: DataFrame, meter_links: DataFrame) -> DataFrame:
    """Registry attributes plus the primary link's metering id, unit, line and ratios."""
    reg = A.transformer_assets(transformers).select(
        "asset_id", "city_id", "crew_id", "rural_flag", "ownership_code", "rating"
    )
    link = A.primary_link(meter_links).select(
        "asset_id", "metering_id", "unit_id", "feeder_id", "ct_ratio", "pt_ratio"
    )
    return reg.join(link, "asset_id", "left").select("asset_id", *TRANSFORMER_ATTRS)


def resolved_transformer_readings(
    transformer_readings: DataFrame, meter_links: DataFrame, transformers: DataFrame
) -> DataFrame:
    """Readings re-keyed from metering id to every registered transformer linked to it."""
    lk = A.registered_links(meter_links, A.TRANSFORMER, A.transformer_assets(transformers))
    return transformer_readings.join(lk, "metering_id", "inner").select(
        "asset_id", "metering_id", "ts", "dt", "ua", "ub", "uc", "ia", "ib", "ic", "p", "q", "s",
        "multiplier",
    )


def transformer_day_stats(
    transformers: DataFrame, meter_links: DataFrame, transformer_readings: DataFrame, lo, hi
) -> DataFrame:
    """Per registered transformer and dt, merged partial aggregates of its meters' readings.

    Readings are reduced per meter and day *before* the crosswalk join, so the
    join sees one row per meter-day instead of every reading.
    """
    readings = S.normalize_transformer_readings(scan_period(transformer_readings, "dt", lo, hi))
    per_meter = S.reading_stats(readings, ["device_id", "dt"]).withColumnRenamed("device_id", "metering_id")
    lk = A.registered_links(meter_links, A.TRANSFORMER, A.transformer_assets(transformers))
    per_asset = per_meter.join(lk, "metering_id", "inner").drop("metering_id")
    return S.merge_reading_stats(per_asset, ["asset_id", "dt"])


def transformer_status_daily(
    transformers: DataFrame, meter_links: DataFrame, transformer_readings: DataFrame, start, end
) -> DataFrame:
    """Per transformer and day in ``[start, end)`` with at least one reading."""
    lo, hi = _days(start, end)
    stats = transformer_day_stats(transformers, meter_links, transformer_readings, lo, hi)
    profile = transformer_status_profile(transformers, meter_links)
    return stats.join(profile, "asset_id", "inner").select(
        "asset_id", F.col("dt").alias("day"), period_key("dt", DAY).alias("period_key"),
        *TRANSFORMER_ATTRS, *S.finish_status("rating"),
    )


def rollup_transformer_status(
    daily: DataFrame, transformers: DataFrame, meter_links: DataFrame, spans: dict
) -> DataFrame:
    """Merge transformer day rows into the periods of ``spans``; profile from the current registry."""
    stamped = stamp_grains(daily.drop("period_key"), "day", spans)
    merged = S.merge_status(stamped, ["asset_id", *PERIOD_KEYS])
    profile = transformer_status_profile(transformers, meter_links)
    return merged.join(profile, "asset_id", "inner").select(
        "asset_id", *PERIOD_KEYS, *TRANSFORMER_ATTRS, *S.MEASURE_COLUMNS
    )


def long_transformer_status(
    monthly: DataFrame, transformers: DataFrame, meter_links: DataFrame, spans: dict
) -> DataFrame:
    """Merge transformer month rows into quarters, halves or years."""
    stamped = stamp_grains(_month_rows(monthly), "month_start", spans)
    merged = S.merge_status(stamped, ["asset_id", *PERIOD_KEYS])
    profile = transformer_status_profile(transformers, meter_links)
    return merged.join(profile, "asset_id", "inner").select(
        "asset_id", *PERIOD_KEYS, *TRANSFORMER_ATTRS, *S.MEASURE_COLUMNS
    )


def transformer_status_rollups(
    transformers: DataFrame, meter_links: DataFrame, transformer_readings: DataFrame, spans: dict
) -> DataFrame:
    """Transformer status of weeks and/or months, from day rows computed once."""
    for g in spans:
        _check_grain(g, SHORT_GRAINS)
    lo, hi = day_span(spans)
    daily = transformer_status_daily(transformers, meter_links, transformer_readings, lo, hi)
    return rollup_transformer_status(daily, transformers, meter_links, spans)


def transformer_status_longs(
    transformers: DataFrame, meter_links: DataFrame, transformer_readings: DataFrame, spans: dict
) -> DataFrame:
    """Transformer status of quarters, halves and/or years from month rows."""
    for g in spans:
        _check_grain(g, LONG_GRAINS)
    lo, hi = day_span(spans)
    monthly = transformer_status_rollups(transformers, meter_links, transformer_readings, {MONTH: (lo, hi)})
    return long_transformer_status(monthly, transformers, meter_links, spans)


def transformer_status_rollup(
    transformers: DataFrame, meter_links: DataFrame, transformer_readings: DataFrame, grain: str, start, end
) -> DataFrame:
    """Per registered transformer and week or month beginning in ``[start, end)``."""
    return transformer_status_rollups(transformers, meter_links, transformer_readings, {grain: (start, end)})


def transformer_status_long(
    transformers: DataFrame, meter_links: DataFrame, transformer_readings: DataFrame, grain: str, start, end
) -> DataFrame:
    """Per registered transformer and quarter, half or year beginning in ``[start, end)``."""
    return transformer_status_longs(transformers, meter_links, transformer_readings, {grain: (start, end)})
