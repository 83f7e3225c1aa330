"""Operating status of assets from telemetry: extremes with times, mean load,
load factor, load rate and sample counts.

The work is split into mergeable partial aggregates so that it never needs a
whole group in one task:

1. ``reading_stats`` reduces readings per device and day.  Every aggregate is
   a built-in (``min`` over a struct for "extreme with its time", ``sum``,
   ``count``), so Spark combines partially on the map side; a device that
   reports far more often than others costs one partial row per map task,
   not a skewed reducer.
2. ``merge_reading_stats`` merges device-day partials into asset-day rows
   (a transformer may have several meters).
3. ``finish_status`` turns merged partials into report columns.
4. ``merge_status`` merges finished report rows (days into weeks or months,
   months into quarters, halves or years) by the rollup rules.

Extremes break ties on the earliest time, then on the smallest carried values,
so results never depend on row order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EXTREME_CHANNELS = ("p", "ua", "ub", "uc", "ia", "ib", "ic")
SAMPLE_CHANNELS = ("ua", "ub", "uc", "ia", "ib", "ic", "p", "q")
SAMPLES_PER_DAY = 96

# Output measure columns of every status report, in report order.
MEASURE_COLUMNS = (
    "max_p", "max_p_at", "min_p", "min_p_at", "max_s", "max_s_at", "min_pf", "min_pf_at",
    "max_ua", "max_ua_at", "min_ua", "min_ua_at", "max_ub", "max_ub_at", "min_ub", "min_ub_at",
    "max_uc", "max_uc_at", "min_uc", "min_uc_at", "max_ia", "max_ia_at", "min_ia", "min_ia_at",
    "max_ib", "max_ib_at", "min_ib", "min_ib_at", "max_ic", "max_ic_at", "min_ic", "min_ic_at",
    "mean_p", "load_factor", "load_rate", "expected_samples", "samples_ua", "samples_ub",
    "samples_uc", "samples_ia", "samples_ib", "samples_ic", "samples_pf", "samples_p", "samples_q",
)
COUNT_COLUMNS = (
    "expected_samples", "samples_ua", "samples_ub", "samples_uc", "samples_ia", "samples_ib",
    "samples_ic", "samples_pf", "samples_p", "samples_q",
)


def normalize_feeder_readings(readings: DataFrame) -> DataFrame:
    """Feeder telemetry in the common shape (device_id = asset_id, computed s, multiplier 1)."""
    return readings.select(
        F.lit("feeder").alias("asset_kind"),
        F.col("asset_id").alias("device_id"),
        "ts", "dt",
        F.col("uab").alias("ua"), F.col("ubc").alias("ub"), F.col("uca").alias("uc"),
        "ia", "ib", "ic", "p", "q",
        F.sqrt(F.col("p") * F.col("p") + F.col("q") * F.col("q")).alias("s"),
        F.lit(1.0).alias("multiplier"),
    )


def normalize_transformer_readings(readings: DataFrame) -> DataFrame:
    """Transformer telemetry in the common shape (device_id = metering_id, stored s)."""
    return readings.select(
        F.lit("transformer").alias("asset_kind"),
        F.col("metering_id").alias("device_id"),
        "ts", "dt", "ua", "ub", "uc", "ia", "ib", "ic", "p", "q", "s", "multiplier",
    )


def normalize_readings(feeder_readings: DataFrame, transformer_readings: DataFrame) -> DataFrame:
    """Both kinds of telemetry stacked in one shape."""
    return normalize_feeder_readings(feeder_readings).unionByName(
        normalize_transformer_readings(transformer_readings)
    )


def _hi(v: Column, ts: Column) -> Column:
    # largest value, earliest time on ties; NULL values never win
    return F.min(F.when(v.isNotNull(), F.struct((-v).alias("k"), ts.alias("t"), v.alias("v"))))


def _lo(v: Column, ts: Column) -> Column:
    return F.min(F.when(v.isNotNull(), F.struct(v.alias("k"), ts.alias("t"), v.alias("v"))))


def _peak(s: Column, ts: Column, p: Column, q: Column, m: Column) -> Column:
    # row with the largest s: earliest time on ties, then the smallest p, q, multiplier
    return F.min(
        F.when(
            s.isNotNull(),
            F.struct(
                (-s).alias("k"), ts.alias("t"),
                p.isNull().alias("pn"), p.alias("p"),
                q.isNull().alias("qn"), q.alias("q"),
                m.isNull().alias("mn"), m.alias("m"),
                s.alias("v"),
            ),
        )
    )


def _partial_aggs() -> list[Column]:
    ts = F.col("ts")
    aggs = []
    for c in EXTREME_CHANNELS:
        aggs.append(_hi(F.col(c), ts).alias(f"hi_{c}"))
        aggs.append(_lo(F.col(c), ts).alias(f"lo_{c}"))
    aggs.append(_peak(F.col("s"), ts, F.col("p"), F.col("q"), F.col("multiplier")).alias("peak"))
    aggs += [
        F.sum("p").alias("sum_p"),
        F.count("p").alias("n_p"),
        F.count(F.lit(1)).alias("n_rows"),
    ]
    aggs += [F.count(c).alias(f"samples_{c}") for c in SAMPLE_CHANNELS]
    return aggs


def reading_stats(readings: DataFrame, keys: list[str]) -> DataFrame:
    """Partial status aggregates of normalized readings per ``keys`` (e.g. device and dt)."""
    return readings.groupBy(*keys).agg(*_partial_aggs())


def merge_reading_stats(stats: DataFrame, keys: list[str]) -> DataFrame:
    """Merge partial aggregates (e.g. several meters of one transformer) per ``keys``."""
    aggs = []
    for c in EXTREME_CHANNELS:
        aggs += [F.min(f"hi_{c}").alias(f"hi_{c}"), F.min(f"lo_{c}").alias(f"lo_{c}")]
    aggs.append(F.min("peak").alias("peak"))
    aggs += [F.sum("sum_p").alias("sum_p"), F.sum("n_p").alias("n_p"), F.sum("n_rows").alias("n_rows")]
    aggs += [F.sum(f"samples_{c}").alias(f"samples_{c}") for c in SAMPLE_CHANNELS]
    return stats.groupBy(*keys).agg(*aggs)


def safe_div(a: Column, b: Column) -> Column:
    """``a / b``, NULL when ``b`` is NULL or zero."""
    return F.when(b.isNotNull() & (b != 0), a / b)


def finish_status(rating: str = "rating") -> list[Column]:
    """Report measure columns from merged partials joined to the asset's rating.

    A row without partials (a silent asset-day) gets NULL everywhere.
    """
    silent = F.col("n_rows").isNull()
    peak = F.col("peak")
    cols: dict[str, Column] = {}
    for c in EXTREME_CHANNELS:
        hi, lo = F.col(f"hi_{c}"), F.col(f"lo_{c}")
        cols[f"max_{c}"], cols[f"max_{c}_at"] = hi["v"], hi["t"]
        cols[f"min_{c}"], cols[f"min_{c}_at"] = lo["v"], lo["t"]
    cols["max_s"] = F.sqrt(peak["p"] * peak["p"] + peak["q"] * peak["q"])
    cols["max_s_at"] = peak["t"]
    cols["min_pf"] = F.lit(None).cast("double")
    cols["min_pf_at"] = F.lit(None).cast("timestamp_ntz")
    mean_p = F.when(F.col("n_p") == F.col("n_rows"), F.col("sum_p") / F.col("n_p"))
    cols["mean_p"] = mean_p
    cols["load_factor"] = safe_div(mean_p, F.col("hi_p")["v"])
    cols["load_rate"] = safe_div(peak["v"] * peak["m"] * F.lit(100.0), F.col(rating))
    cols["expected_samples"] = F.when(~silent, F.lit(SAMPLES_PER_DAY).cast("long"))
    for c in SAMPLE_CHANNELS:
        cols[f"samples_{c}"] = F.col(f"samples_{c}").cast("long")
    cols["samples_pf"] = F.when(~silent, F.lit(0).cast("long"))
    return [cols[n].alias(n) for n in MEASURE_COLUMNS]


def merge_status(
    rows: DataFrame,
    keys: list[str],
    strict: bool = True,
    latest: tuple[str, ...] = (),
    order_col: str | None = None,
) -> DataFrame:
    """Merge status report rows (days or months) into coarser periods.

    Extremes keep the winning row's time (earliest on ties); ``mean_p`` is the
    unweighted mean of the child means; counts are sums; ``load_rate`` is the
    largest child value; ``load_factor`` is recomputed.  With ``strict`` any
    NULL child makes the merged mean or sum NULL.  Columns in ``latest`` are
    taken from the child row with the largest ``order_col``.  ``n_merged`` is
    the number of child rows.
    """
    aggs: list[Column] = [F.count(F.lit(1)).alias("n_merged")]
    for c in EXTREME_CHANNELS + ("s",):
        mx, mx_at = F.col(f"max_{c}"), F.col(f"max_{c}_at")
        aggs.append(F.min(F.when(mx.isNotNull(), F.struct((-mx).alias("k"), mx_at.alias("t"), mx.alias("v")))).alias(f"hi_{c}"))
        if c != "s":
            mn, mn_at = F.col(f"min_{c}"), F.col(f"min_{c}_at")
            aggs.append(F.min(F.when(mn.isNotNull(), F.struct(mn.alias("k"), mn_at.alias("t"), mn.alias("v")))).alias(f"lo_{c}"))
    n = F.count(F.lit(1))

    def strict_agg(fn, c):
        return F.when(F.count(c) == n, fn(c)) if strict else fn(c)

    aggs.append(strict_agg(F.avg, "mean_p").alias("mean_p"))
    aggs.append(F.max("load_rate").alias("load_rate"))
    for c in COUNT_COLUMNS:
        aggs.append(strict_agg(F.sum, c).cast("long").alias(c))
    if latest:
        aggs.append(F.max(F.struct(F.col(order_col).alias("o"), *latest)).alias("latest"))
    merged = rows.groupBy(*keys).agg(*aggs)
    cols: dict[str, Column] = {}
    for c in EXTREME_CHANNELS + ("s",):
        cols[f"max_{c}"] = F.col(f"hi_{c}")["v"]
        cols[f"max_{c}_at"] = F.col(f"hi_{c}")["t"]
        if c != "s":
            cols[f"min_{c}"] = F.col(f"lo_{c}")["v"]
            cols[f"min_{c}_at"] = F.col(f"lo_{c}")["t"]
    cols["min_pf"] = F.lit(None).cast("double")
    cols["min_pf_at"] = F.lit(None).cast("timestamp_ntz")
    cols["mean_p"] = F.col("mean_p")
    cols["load_factor"] = safe_div(F.col("mean_p"), F.col("hi_p")["v"])
    cols["load_rate"] = F.col("load_rate")
    for c in COUNT_COLUMNS:
        cols[c] = F.col(c)
    extra = [F.col("latest")[c].alias(c) for c in latest]
    return merged.select(*keys, *extra, *[cols[n].alias(n) for n in MEASURE_COLUMNS], "n_merged")


def blank_partial(merged: DataFrame, n_children: Column) -> DataFrame:
    """Merged rows whose means and sums are NULL unless all ``n_children`` rows of the period were merged.

    Extremes are found by sorting, so silent rows, which add nothing but their number, are best left out of a merge.
    """
    whole = F.col("n_merged") == n_children
    return merged.withColumns({c: F.when(whole, F.col(c)) for c in ("mean_p", "load_factor", *COUNT_COLUMNS)})
