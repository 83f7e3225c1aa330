"""Registry, crosswalk and calendar views used by the reports and exposed on their own."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.functions.periods import (
    GRAINS, assign_period, in_span, py_period_end, py_period_starts, stamp_all_grains,
)
from gridlens.operators import assets as A
from gridlens.operators import status as S


def period_assignment(tickets: DataFrame) -> DataFrame:
    """Every distinct statistics date of the tickets stamped with its period at all six grains."""
    dates = tickets.select(F.col("stat_date").alias("date")).where(F.col("date").isNotNull()).distinct()
    return stamp_all_grains(dates, "date", GRAINS).select("date", "grain", "period_key", "period_start", "period_end")


def readings_normalized(feeder_readings: DataFrame, transformer_readings: DataFrame) -> DataFrame:
    """Both kinds of telemetry in one shape, one row per reading row."""
    return S.normalize_readings(feeder_readings, transformer_readings)


def asset_coverage(
    feeders: DataFrame, transformers: DataFrame, meter_links: DataFrame, feeder_readings: DataFrame,
    transformer_readings: DataFrame, grain: str, start, end,
) -> DataFrame:
    """Per period and registered asset: linked meters, reading rows, mapped and reporting flags.

    Feeder readings match on the asset id, so an unmapped feeder can report;
    transformer readings match through the crosswalk.  Readings are counted
    per device and period before any join.
    """
    starts = py_period_starts(grain, start, end)
    lo = starts[0] if starts else None
    hi = py_period_end(starts[-1], grain) if starts else None
    periods = F.array(*[F.lit(s) for s in starts]) if starts else F.array().cast("array<date>")

    f_assets = A.feeder_registry(feeders).select(F.lit(A.FEEDER).alias("asset_kind"), "asset_id").distinct()
    t_assets = A.transformer_assets(transformers).select(F.lit(A.TRANSFORMER).alias("asset_kind"), "asset_id").distinct()
    assets = f_assets.unionByName(t_assets)
    spine = assets.select("asset_kind", "asset_id", F.explode(periods).alias("period_start"))

    meters = A.links(meter_links, A.FEEDER).withColumn("asset_kind", F.lit(A.FEEDER)).unionByName(
        A.links(meter_links, A.TRANSFORMER).withColumn("asset_kind", F.lit(A.TRANSFORMER))
    )
    meter_counts = meters.groupBy("asset_kind", "asset_id").agg(F.count("*").alias("meters"))

    if starts:
        fr = feeder_readings.where(in_span("dt", lo, hi))
        tr = transformer_readings.where(in_span("dt", lo, hi))
    else:
        fr, tr = feeder_readings.limit(0), transformer_readings.limit(0)
    f_counts = assign_period(fr.select("asset_id", "dt"), "dt", grain).groupBy("asset_id", "period_start").agg(
        F.count("*").alias("readings")
    ).withColumn("asset_kind", F.lit(A.FEEDER))
    per_meter = assign_period(tr.select("metering_id", "dt"), "dt", grain).groupBy("metering_id", "period_start").agg(
        F.count("*").alias("readings")
    )
    t_links = A.links(meter_links, A.TRANSFORMER)
    t_counts = per_meter.join(t_links, "metering_id", "inner").groupBy("asset_id", "period_start").agg(
        F.sum("readings").alias("readings")
    ).withColumn("asset_kind", F.lit(A.TRANSFORMER))
    counts = f_counts.unionByName(t_counts)

    out = spine.join(meter_counts, ["asset_kind", "asset_id"], "left").join(
        counts, ["asset_kind", "asset_id", "period_start"], "left"
    )
    meters_c = F.coalesce(F.col("meters"), F.lit(0)).cast("long")
    readings_c = F.coalesce(F.col("readings"), F.lit(0)).cast("long")
    stamped = assign_period(out, "period_start", grain)
    return stamped.select(
        "asset_kind", "asset_id", "grain", "period_key", meters_c.alias("meters"), (meters_c > 0).alias("mapped"),
        readings_c.alias("readings"), (readings_c > 0).alias("reporting"),
    )

