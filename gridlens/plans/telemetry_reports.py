"""Reports on what telemetry did and did not bring: silent stretches, losses between feeders and
their transformers, load means weighted by samples, and how incoming rows were used.

Readings are reduced per device and day (or quarter-hour) before any join, so a meter that reports far
more often than others is one row there like any other.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlens.functions.periods import day_span, in_span, py_date, stamp_grains
from gridlens.operators import assets as A
from gridlens.sources.tables import scan_period

PERIOD = ["grain", "period_key"]
COUNTED = "counted"


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


# --- silent stretches ---------------------------------------------------------------------------


def telemetry_silences(
    feeders: DataFrame, transformers: DataFrame, meter_links: DataFrame, feeder_readings: DataFrame,
    transformer_readings: DataFrame, start, end,
) -> DataFrame:
    """Every unbroken run of days in ``[start, end)`` on which a registered asset sent nothing.

    The days between one report and the next are a run, so only reporting days are held, as one array
    per asset: days before ``start`` count for ``last_report`` alone.
    """
    lo, hi = F.lit(py_date(start)), F.lit(py_date(end))

    def reported(readings: DataFrame, device: str) -> DataFrame:
        return readings.where(F.col("dt") < hi).groupBy(device).agg(F.collect_set("dt").alias("days"))

    of_feeders = reported(feeder_readings, "asset_id")
    # a transformer reports through any of its meters
    of_transformers = (
        reported(transformer_readings, "metering_id").join(A.links(meter_links, A.TRANSFORMER), "metering_id")
        .groupBy("asset_id").agg(F.flatten(F.collect_list("days")).alias("days"))
    )
    assets = _union([
        registry.select("asset_id").distinct().join(days, "asset_id", "left").withColumn("asset_kind", F.lit(kind))
        for kind, registry, days in ((A.FEEDER, feeders, of_feeders), (A.TRANSFORMER, transformers, of_transformers))
    ])
    # a null before the first report begins the range
    reports = F.concat(F.array(F.lit(None).cast("date")), F.sort_array(F.array_distinct(F.coalesce("days", F.array().cast("array<date>")))))
    ends = assets.select("asset_kind", "asset_id", reports.alias("reports"))
    runs = F.transform(
        "reports",
        lambda day, i: F.struct(
            F.greatest(lo, F.date_add(day, 1)).alias("silent_from"),
            F.date_sub(F.coalesce(F.get("reports", i + 1), hi), 1).alias("silent_to"), day.alias("last_report"),
        ),
    )
    silent = ends.select("asset_kind", "asset_id", F.inline(F.filter(runs, lambda r: r["silent_from"] <= r["silent_to"])))
    return silent.select(
        "asset_kind", "asset_id", "silent_from", "silent_to",
        (F.datediff("silent_to", "silent_from") + 1).cast("long").alias("days"), "last_report",
        (F.col("silent_to") == F.date_sub(hi, 1)).alias("ongoing"),
    )


# --- energy and losses --------------------------------------------------------------------------


def quarter_of(ts: str) -> Column:
    """Quarter-hour of the day, 0 to 95."""
    return (F.hour(ts) * 4 + F.floor(F.minute(ts) / 15)).cast("int")


def read_between(readings: DataFrame, lo, hi) -> DataFrame:
    """Readings taken in ``[lo, hi)`` by their own time, whatever day they were filed under."""
    return readings.where((F.col("ts") >= F.lit(lo).cast("timestamp_ntz")) & (F.col("ts") < F.lit(hi).cast("timestamp_ntz")))


def power_readings(readings: DataFrame, device: str, power: Column) -> DataFrame:
    """Readings with power (columns: the device, ts, power), those repeated in every column once."""
    values = readings.select(device, "ts", power.alias("power"), F.xxhash64(*readings.columns).alias("row"))
    return values.where(F.col("power").isNotNull()).distinct().drop("row")


def quarter_hour_power(readings: DataFrame, device: str, power: Column, lo, hi) -> DataFrame:
    """Mean power per device and quarter-hour of ``ts``. Columns: the device, day, quarter (0 to 95), power."""
    once = power_readings(read_between(readings, lo, hi), device, power)
    return once.groupBy(device, F.to_date("ts").alias("day"), quarter_of("ts").alias("quarter")).agg(F.avg("power").alias("power"))


def quarter_hour_energy(readings: DataFrame, device: str, power: Column, lo, hi) -> DataFrame:
    """Energy in MWh per device and quarter-hour: a quarter of the mean power there, in MW."""
    return quarter_hour_power(readings, device, power, lo, hi).select(device, "day", "quarter", (F.col("power") / 4).alias("energy"))


def feeder_line_loss(
    feeders: DataFrame, meter_links: DataFrame, feeder_readings: DataFrame, transformer_readings: DataFrame, spans: dict,
) -> DataFrame:
    """Per registered feeder and period: energy sent out, energy its transformers' meters took, and the loss.

    Only quarter-hours in which the feeder itself has energy count, on both sides. ``spans`` maps each grain to
    the range its periods begin in.
    """
    lo, hi = day_span(spans)
    sent = quarter_hour_energy(feeder_readings, "asset_id", F.col("p"), lo, hi)
    sent = sent.join(feeders.select("asset_id").distinct(), "asset_id", "left_semi")
    taken = quarter_hour_energy(transformer_readings, "metering_id", F.col("p") * F.col("multiplier") / 1000, lo, hi)
    linked = meter_links.where(
        (F.col("asset_kind") == A.TRANSFORMER) & F.col("metering_id").isNotNull() & F.col("feeder_id").isNotNull()
    ).select(F.col("feeder_id").alias("asset_id"), "metering_id").distinct()

    # days first: a period adds up its days
    supplied = sent.groupBy("asset_id", "day").agg(F.count("*").alias("quarters"), F.sum("energy").alias("supplied"))
    supplied = stamp_grains(supplied, "day", spans).groupBy("asset_id", *PERIOD).agg(
        F.sum("quarters").alias("quarters"), F.sum("supplied").alias("supplied")
    )
    matched = taken.join(linked, "metering_id").join(sent.select("asset_id", "day", "quarter"), ["asset_id", "day", "quarter"], "left_semi")
    by_meter = matched.groupBy("asset_id", "metering_id", "day").agg(F.sum("energy").alias("energy"))
    by_meter = stamp_grains(by_meter, "day", spans).groupBy("asset_id", *PERIOD, "metering_id").agg(F.sum("energy").alias("energy"))
    delivered = by_meter.groupBy("asset_id", *PERIOD).agg(F.count("*").alias("reporting_meters"), F.sum("energy").alias("delivered"))
    meters = linked.groupBy("asset_id").agg(F.count("*").alias("meters"))
    loss = F.col("supplied") - F.col("delivered")
    return supplied.join(delivered, ["asset_id", *PERIOD], "left").join(meters, "asset_id", "left").select(
        "asset_id", *PERIOD, "quarters", "supplied", F.coalesce("meters", F.lit(0)).cast("long").alias("meters"),
        F.coalesce("reporting_meters", F.lit(0)).cast("long").alias("reporting_meters"), "delivered", loss.alias("loss"),
        F.when(F.col("supplied") != 0, loss * 100 / F.col("supplied")).alias("loss_rate"),
    )


# --- weighted means -----------------------------------------------------------------------------


def weighted_load_means(
    feeders: DataFrame, org_units: DataFrame, feeder_readings: DataFrame, transformers: DataFrame,
    meter_links: DataFrame, transformer_readings: DataFrame, spans: dict,
) -> DataFrame:
    """Mean load, largest load and load factor per asset and period, each day weighted by its samples.

    Sums and counts per device and day merge into any coarser period, so months give their quarter's mean.
    """
    lo, hi = day_span(spans)

    def per_day(readings: DataFrame, device: str) -> DataFrame:
        rows = scan_period(readings, "dt", lo, hi).where(F.col("p").isNotNull())
        return rows.groupBy(device, "dt").agg(F.count("*").alias("n"), F.sum("p").alias("total"), F.max("p").alias("top"))

    known = A.feeder_profile(feeders, org_units).select("asset_id").distinct()
    links = A.registered_links(meter_links, A.TRANSFORMER, A.transformer_assets(transformers))
    days = _union([
        per_day(feeder_readings, "asset_id").join(known, "asset_id", "left_semi").withColumn("asset_kind", F.lit(A.FEEDER)),
        per_day(transformer_readings, "metering_id").join(links, "metering_id").drop("metering_id")
        .withColumn("asset_kind", F.lit(A.TRANSFORMER)),
    ])
    merged = stamp_grains(days, "dt", spans).groupBy("asset_kind", "asset_id", *PERIOD).agg(
        F.sum("n").alias("samples_p"), (F.sum("total") / F.sum("n")).alias("mean_p"), F.max("top").alias("max_p")
    )
    return merged.withColumn("load_factor", F.when(F.col("max_p") != 0, F.col("mean_p") / F.col("max_p")))


# --- what became of incoming rows ---------------------------------------------------------------


def excluded_facts(
    feeder_readings: DataFrame, transformer_readings: DataFrame, alarms: DataFrame, switch_events: DataFrame,
    switch_tags: DataFrame, switches: DataFrame, feeders: DataFrame, transformers: DataFrame,
    meter_links: DataFrame, org_units: DataFrame, start, end,
) -> DataFrame:
    """Rows of four fact tables per day in ``[start, end)`` and the first reason to leave them out.

    Every row has exactly one reason or is 'counted', so the rows of a source and day add up to its table.
    Rows are counted per device and day before they meet a registry.
    """
    yes = F.lit(True)

    def flagged(column: str, name: str) -> Column:
        return F.coalesce(F.col(column), F.lit(False)).alias(name)

    def counted(rows: DataFrame, source: str, day: str, reasons: list[tuple[str, Column]]) -> DataFrame:
        reason = reduce(lambda rest, r: F.when(r[1], r[0]).otherwise(rest), reversed(reasons), F.lit(COUNTED))
        return rows.groupBy(F.lit(source).alias("source"), F.col(day).alias("day"), reason.alias("reason")).agg(F.sum("rows").alias("rows"))

    def per(rows: DataFrame, *keys: str) -> DataFrame:
        return rows.groupBy(*keys).agg(F.count("*").alias("rows"))

    units = org_units.select(F.col("unit_id").alias("crew_id")).distinct().withColumn("known_crew", yes)
    lines = feeders.select("asset_id", "crew_id").distinct().join(units, "crew_id", "left")
    lines = lines.groupBy("asset_id").agg(F.bool_or(flagged("known_crew", "k")).alias("crew")).withColumn("registered", yes)
    by_feeder = per(scan_period(feeder_readings, "dt", start, end), "asset_id", "dt").join(lines, "asset_id", "left")
    out = [counted(by_feeder, "feeder_readings", "dt", [("unregistered", F.col("registered").isNull()), ("crew", ~F.col("crew"))])]

    registry = transformers.select("asset_id").distinct().withColumn("registered", yes)
    meters = A.links(meter_links, A.TRANSFORMER).join(registry, "asset_id", "left").groupBy("metering_id").agg(
        F.bool_or(flagged("registered", "r")).alias("registered")
    )
    by_meter = per(scan_period(transformer_readings, "dt", start, end), "metering_id", "dt").join(meters, "metering_id", "left")
    out.append(counted(by_meter, "transformer_readings", "dt", [("unlinked", F.col("registered").isNull()), ("unregistered", ~F.col("registered"))]))

    copies = per(scan_period(alarms, "dt", start, end), *alarms.columns)
    copies = copies.join(lines.select("asset_id", "registered"), "asset_id", "left")
    left_out = (F.col("alarm_date") != F.col("dt")) | ((F.col("asset_kind") == A.FEEDER) & F.col("registered").isNull())
    # of equal rows the first is counted and the others are repeats
    parts = F.when(left_out, F.array(F.struct(F.lit(False).alias("again"), F.col("rows").alias("n")))).otherwise(
        F.array(F.struct(F.lit(False).alias("again"), F.lit(1).cast("long").alias("n")), F.struct(yes.alias("again"), (F.col("rows") - 1).alias("n")))
    )
    copies = copies.select("asset_kind", "alarm_date", "dt", "registered", F.inline(parts)).where("n > 0").withColumnRenamed("n", "rows")
    out.append(counted(copies, "alarms", "dt", [
        ("date", F.col("alarm_date") != F.col("dt")),
        ("unregistered", (F.col("asset_kind") == A.FEEDER) & F.col("registered").isNull()), ("repeat", F.col("again")),
    ]))

    events = switch_events.select("switch_id", F.to_date("ts").alias("day"), F.coalesce(F.col("switch_state") == "0", F.lit(False)).alias("open"))
    tags = switch_tags.select("switch_id", F.to_date("ts").alias("day")).distinct().withColumn("tagged", yes)
    known = switches.select("switch_id").distinct().withColumn("registered", yes)
    by_switch = per(events.where(in_span("day", start, end)), "switch_id", "day", "open")
    by_switch = by_switch.join(tags, ["switch_id", "day"], "left").join(known, "switch_id", "left")
    out.append(counted(by_switch, "switch_events", "day", [
        ("state", ~F.col("open")), ("tagged", F.col("tagged").isNotNull()), ("unregistered", F.col("registered").isNull()),
    ]))
    return _union(out)
