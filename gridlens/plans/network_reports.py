"""Reports for operating and planning the network: interruptions worked out from breaker events, alarms
detected in telemetry, the units' peak loads, and a monthly overview of every unit.

Events and readings are reduced per switch or meter and day before any join or ordering over a longer time,
so a switch or meter with very many rows is spread over its days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlens.functions import classify
from gridlens.functions.periods import MONTH, day_span, in_span, period_list, period_key, py_date, py_period_span, stamp_grains
from gridlens.operators import assets as A
from gridlens.operators.hierarchy import with_unit_info
from gridlens.operators.status import safe_div
from gridlens.plans import ticket_trip_reports as TT
from gridlens.plans import unit_reports as UR
from gridlens.plans.telemetry_reports import quarter_hour_power, quarter_of, read_between

PERIOD = ["grain", "period_key"]

# --- interruptions ------------------------------------------------------------------------------

CLOSED = "1"


def open_times(switch_events: DataFrame, switch_tags: DataFrame, until) -> DataFrame:
    """Times a switch was open after an untagged trip: switch_id, opened, closed.

    A trip lasts until the switch's next closing event, or else until the last event of all switches. Trips before
    the same closing are one row.
    """
    day = F.to_date("ts").alias("day")
    first = switch_events.agg(F.min(F.to_date("ts"))).first()[0] or py_date(until)
    trips = TT.untagged_trips(switch_events, switch_tags, MONTH, first.replace(day=1), until).select("switch_id", "ts", day)
    closings = switch_events.where(F.col("switch_state") == CLOSED).select("switch_id", "ts", day)
    # within the day by an ordered window; beyond it from one row per switch and day
    events = trips.withColumn("closing", F.lit(None).cast("timestamp_ntz")).unionByName(closings.withColumn("closing", F.col("ts")))
    # of events at the same time, the closing counts as after the trip
    rest_of_day = Window.partitionBy("switch_id", "day").orderBy(F.desc("ts"), F.col("closing").isNull())
    same_day = events.withColumn("closed", F.min("closing").over(rest_of_day)).where(F.col("closing").isNull())
    same_day = same_day.groupBy("switch_id", "day", "closed").agg(F.min("ts").alias("opened"))
    firsts = closings.groupBy("switch_id", "day").agg(F.min("ts").alias("first_closing"))
    later = Window.partitionBy("switch_id").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    days = same_day.groupBy("switch_id", "day").agg(F.min(F.when(F.col("closed").isNull(), F.col("opened"))).alias("left_open"))
    days = days.join(firsts, ["switch_id", "day"], "full").withColumn("closed", F.min("first_closing").over(later))
    overnight = days.where(F.col("left_open").isNotNull()).select("switch_id", F.col("left_open").alias("opened"), "closed")
    last = switch_events.agg(F.max("ts").alias("last")).scalar()
    whole = same_day.where(F.col("closed").isNotNull()).select("switch_id", "opened", "closed").unionByName(overnight)
    return whole.select("switch_id", "opened", F.coalesce("closed", last).alias("closed")).where("closed > opened")


def joined_times(times: DataFrame, keys: list[str]) -> DataFrame:
    """Touching or overlapping times (opened, closed) of the same keys as one."""
    ordered = Window.partitionBy(*keys).orderBy("opened", "closed")
    before = F.max("closed").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    starts = times.withColumn("new", F.coalesce((F.col("opened") > before).cast("int"), F.lit(1)))
    runs = starts.withColumn("run", F.sum("new").over(ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return runs.groupBy(*keys, "run").agg(F.min("opened").alias("opened"), F.max("closed").alias("closed")).drop("run")


def interruption_hours(
    switch_events: DataFrame, switch_tags: DataFrame, switches: DataFrame, transformers: DataFrame,
    meter_links: DataFrame, org_units: DataFrame, start, end,
) -> DataFrame:
    """Per month, unit and area: transformers cut off by open switches, how often and for how many hours.

    A feeder is off while any of its switches is open, and with it the transformers whose metering link names it.
    Units without interruptions have rows too.
    """
    lo, hi = py_period_span(MONTH, start, end)
    feeder_of = switches.where(F.col("feeder_id").isNotNull()).select("switch_id", "feeder_id").distinct()
    off = open_times(switch_events, switch_tags, hi).join(feeder_of, "switch_id").select("feeder_id", "opened", "closed")
    # joined within each day first, so that a busy feeder is not ordered as a whole
    off = joined_times(joined_times(off.withColumn("day", F.to_date("opened")), ["feeder_id", "day"]), ["feeder_id"])
    month = F.explode(F.sequence(F.trunc("opened", "month"), F.trunc("closed", "month"), F.expr("interval 1 month")))
    parts = off.select("*", month.alias("month")).where(in_span("month", lo, hi))
    begin, stop = (F.col(c).cast("timestamp_ntz") for c in ("month", "next_month"))
    parts = parts.withColumn("next_month", F.add_months("month", 1)).withColumn(
        "hours", classify.hours_between(F.greatest("opened", begin), F.least("closed", stop))
    ).where("hours > 0")
    by_feeder = parts.groupBy("feeder_id", "month").agg(
        F.count_if(F.trunc("opened", "month") == F.col("month")).alias("n"), F.sum("hours").alias("hours")
    )
    # transformers are counted per feeder and unit before the months are joined
    unit = ["unit_id", "unit_level", "area"]
    targets = TT.transformer_targets(transformers, org_units)
    fed = targets.join(A.primary_link(meter_links).select("asset_id", "feeder_id"), "asset_id")
    fed = fed.where(F.col("feeder_id").isNotNull()).groupBy(*unit, "feeder_id").agg(F.count("*").alias("fed"))
    hit = fed.join(by_feeder, "feeder_id").groupBy(*unit, "month").agg(
        F.sum("fed").alias("affected"), F.sum(F.col("fed") * F.col("n")).alias("interruptions"),
        F.sum(F.col("fed") * F.col("hours")).alias("fault"),
    )
    units = targets.groupBy(*unit).agg(F.count("*").alias("devices"))
    rows = units.select("*", F.inline(period_list({MONTH: (lo, hi)}))).withColumnRenamed("period_start", "month")
    none = F.lit(0).cast("long")
    rows = rows.join(hit, [*unit, "month"], "left").select(
        period_key("month", MONTH).alias("period_key"), *unit, "devices", F.coalesce("affected", none).alias("affected"),
        F.coalesce("interruptions", none).alias("interruptions"), F.coalesce("fault", F.lit(0.0)).alias("fault"),
    )
    return rows.select("*", (F.col("fault") / F.col("devices")).alias("saidi"), (F.col("interruptions") / F.col("devices")).alias("saifi"))


# --- peak loads ---------------------------------------------------------------------------------


def unit_peak_load(
    transformer_readings: DataFrame, meter_links: DataFrame, transformers: DataFrame, org_units: DataFrame, spans: dict,
) -> DataFrame:
    """Per unit and period: the quarter-hour in which its transformers together drew the most power.

    ``coincidence`` compares that peak with the sum of the transformers' own peaks. ``spans`` maps each grain to the
    range its periods begin in.
    """
    lo, hi = day_span(spans)
    unit = ["unit_id", "unit_level"]
    by_meter = quarter_hour_power(transformer_readings, "metering_id", F.col("p") * F.col("multiplier"), lo, hi)
    links = A.registered_links(meter_links, A.TRANSFORMER, A.transformer_assets(transformers))
    loads = by_meter.join(links, "metering_id").groupBy("asset_id", "day", "quarter").agg(F.sum("power").alias("load"))
    targets = TT.transformer_targets(transformers, org_units).where(F.col("area") == classify.AREA_ALL).drop("area")

    slots = loads.join(targets, "asset_id").groupBy(*unit, "day", "quarter").agg(F.sum("load").alias("load"), F.count("*").alias("n"))
    # the smallest of (-load, time) is the largest load, at its earliest time
    top = F.min(F.struct((-F.col("load")).alias("below"), F.col("day").alias("on"), "quarter", "n")).alias("top")
    days = slots.groupBy(*unit, "day").agg(top)
    peaks = stamp_grains(days, "day", spans).groupBy(*PERIOD, *unit).agg(F.min("top").alias("top"))

    own = stamp_grains(loads.groupBy("asset_id", "day").agg(F.max("load").alias("load")), "day", spans)
    own = own.groupBy(*PERIOD, "asset_id").agg(F.max("load").alias("load")).join(targets, "asset_id")
    own = own.groupBy(*PERIOD, *unit).agg(F.count("*").alias("devices"), F.sum("load").alias("own_peaks"))
    at = F.col("top.on").cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.lit(0), F.col("top.quarter") * 15)
    peak = -F.col("top.below")
    return peaks.join(own, [*PERIOD, *unit]).select(
        *PERIOD, *unit, "devices", peak.alias("peak_load"), at.alias("peak_at"), F.col("top.n").alias("peak_devices"),
        "own_peaks", safe_div(peak, F.col("own_peaks")).alias("coincidence"),
    )


# --- alarms from telemetry ----------------------------------------------------------------------

# Limits by alarm code: phase voltage above and below, unbalanced phase currents in %, load rates in %.
OVER_VOLTAGE, UNDER_VOLTAGE, UNBALANCE, OVERLOAD, HEAVY_LOAD = "00110", "00111", "00112", "00115", "00139"
LIMITS = {OVER_VOLTAGE: 235.4, UNDER_VOLTAGE: 198.0, UNBALANCE: 15.0, OVERLOAD: 100.0, HEAVY_LOAD: 80.0}


def alarm_detection(
    transformer_readings: DataFrame, meter_links: DataFrame, transformers: DataFrame, alarms: DataFrame, start, end,
    limits: dict[str, float] = LIMITS,
) -> DataFrame:
    """Alarms that telemetry shows per transformer, day in ``[start, end)`` and code, beside those delivered.

    A quarter-hour is in alarm when any reading in it lies beyond the limit; an unbroken run of them within the day is
    one occurrence. ``limits`` replaces the limit of each code; a code it lacks is neither detected nor compared.
    """
    rows = read_between(transformer_readings, py_date(start), py_date(end))
    phases, currents = ("ua", "ub", "uc"), ("ia", "ib", "ic")
    largest, smallest = F.greatest(*currents), F.least(*currents)
    known = F.col("ia").isNotNull() & F.col("ib").isNotNull() & F.col("ic").isNotNull()
    values = {
        "high": F.greatest(*phases), "low": F.least(*phases),
        "unbalance": F.when(known, safe_div((largest - smallest) * 100, largest)),
        "power": F.sqrt(F.col("p") * F.col("p") + F.col("q") * F.col("q")) * F.col("multiplier"),
    }
    # the extreme of a quarter-hour, at its earliest time; signs turn every measure into "larger is worse"
    worst = {m: -F.lit(1.0) if m == "low" else F.lit(1.0) for m in values}

    def extreme(m: str, value: Column) -> Column:
        return F.min(F.when(value.isNotNull(), F.struct((-value * worst[m]).alias("below"), F.col("ts").alias("at")))).alias(m)

    by_meter = rows.groupBy("metering_id", F.to_date("ts").alias("day"), quarter_of("ts").alias("quarter")).agg(
        *[extreme(m, v) for m, v in values.items()]
    )
    registry = A.transformer_assets(transformers).select("asset_id", "rating")
    links = A.links(meter_links, A.TRANSFORMER).join(registry, "asset_id")
    slots = by_meter.join(links, "metering_id").groupBy("asset_id", "rating", "day", "quarter").agg(*[F.min(m).alias(m) for m in values])

    def value(m: str) -> Column:
        return -F.col(m)["below"] * worst[m]

    rate = safe_div(value("power") * 100, F.col("rating"))
    measures = {
        OVER_VOLTAGE: ("high", value("high")), UNDER_VOLTAGE: ("low", value("low")), UNBALANCE: ("unbalance", value("unbalance")),
        OVERLOAD: ("power", rate), HEAVY_LOAD: ("power", rate),
    }
    found = []
    for code, limit in limits.items():
        m, v = measures[code]
        beyond = v < F.lit(limit) if code == UNDER_VOLTAGE else v > F.lit(limit)
        found += [
            # at most 96 quarter-hours
            F.sort_array(F.collect_list(F.when(beyond, F.col("quarter")))).alias(f"quarters_{code}"),
            F.min(F.when(beyond, F.struct((-v * worst[m]).alias("below"), F.col(m)["at"].alias("at")))).alias(f"worst_{code}"),
        ]
    days = slots.groupBy("asset_id", "day").agg(F.count("*").alias("quarters"), *found)
    delivered = alarms.where(
        (F.col("asset_kind") == A.TRANSFORMER) & F.col("code").isin(*limits) & in_span("alarm_date", start, end)
    ).join(registry, "asset_id", "left_semi")
    delivered = delivered.groupBy("asset_id", F.col("alarm_date").alias("day")).agg(F.collect_set("code").alias("codes"))
    both = days.join(delivered, ["asset_id", "day"], "full")

    def outcome(code: str) -> Column:
        alarmed, top = F.coalesce(f"quarters_{code}", F.array().cast("array<int>")), F.col(f"worst_{code}")
        begins = F.filter(alarmed, lambda q: ~F.array_contains(alarmed, q - 1))
        sign = worst[measures[code][0]]
        return F.struct(
            F.lit(code).alias("code"), F.size(begins).cast("long").alias("occurrences"), (F.size(alarmed) / 4).alias("duration"),
            (-top["below"] * sign).alias("worst"), top["at"].alias("worst_at"),
            F.coalesce(F.array_contains("codes", code), F.lit(False)).alias("delivered"),
        )

    rows = both.select("asset_id", "day", F.coalesce("quarters", F.lit(0)).cast("long").alias("quarters"), F.inline(F.array(*map(outcome, limits))))
    return rows.where("delivered or occurrences > 0").select(
        "asset_id", "day", "code", "occurrences", "duration", "worst", "worst_at", "quarters", "delivered"
    )


# --- monthly overview ---------------------------------------------------------------------------


def unit_scorecard(
    org_units: DataFrame, transformers: DataFrame, switches: DataFrame, switch_events: DataFrame, switch_tags: DataFrame,
    tickets: DataFrame, outages: DataFrame, feeders: DataFrame, meter_links: DataFrame, feeder_readings: DataFrame,
    alarms: DataFrame, start, end,
) -> DataFrame:
    """Per month and unit, also without facts: devices, trips, tickets, reliability, and feeders reporting or in alarm.

    Every figure is the one the report of its subject gives the unit for all areas together.
    """
    lo, hi = py_period_span(MONTH, start, end)
    january = lo.replace(month=1)
    key = ["unit_id", "period_key"]
    units = org_units.select("unit_id", "unit_name", "unit_level")
    months = units.select("*", F.inline(period_list({MONTH: (january, hi)}))).withColumn("period_key", period_key("period_start", MONTH))

    every_area = F.col("area") == classify.AREA_ALL
    devices = TT.device_population(transformers, org_units).where(every_area).drop("area")
    trips = TT.trip_summary(switch_events, switch_tags, switches, feeders, org_units, MONTH, january, hi)
    trips = trips.where(every_area).select(*key, "trips")

    rows = tickets.where(in_span("stat_date", lo, hi)).select(
        "ticket_id", "unit_id", period_key("stat_date", MONTH).alias("period_key"),
        classify.hours_between("reported_at", "restored_at").alias("hours"),
    )
    rows = with_unit_info(rows, "unit_id", org_units, "own")
    counted = rows.select("ticket_id", "period_key", "hours", F.explode(F.array(*TT.ticket_tree_targets(org_units))).alias("unit_id"))
    # per ticket first, so that distinct tickets are a plain count
    per_ticket = counted.where(F.col("unit_id").isNotNull()).groupBy(*key, "ticket_id").agg(F.sum("hours").alias("hours"))
    repairs = per_ticket.groupBy(*key).agg(F.count("ticket_id").alias("tickets"), F.sum("hours").alias("hours"))

    supply = TT.supply_reliability(outages, transformers, org_units, MONTH, lo, hi).where(every_area)
    supply = supply.select(*key, "scope", "rate", "cumulative")

    feeder_rows = [
        UR.feeder_unit_alarms(feeders, org_units, meter_links, feeder_readings, alarms, scope, {MONTH: (lo, hi)})
        .where(F.col("unit_level").isin(*levels) & F.col("item").isin("voltage", "load"))
        for scope, levels in ((UR.CITY, ("3", "4")), (UR.CREW, ("5", "8")))
    ]
    item = F.col("item")
    lines = feeder_rows[0].unionByName(feeder_rows[1]).groupBy(*key).agg(
        F.sum(F.when(item == "load", F.col("registered"))).alias("feeders"),
        F.sum(F.when(item == "load", F.col("reporting"))).alias("reporting_feeders"),
        F.sum(F.when(item == "voltage", F.col("affected"))).alias("voltage_feeders"),
        F.sum(F.when(item == "load", F.col("affected"))).alias("load_feeders"),
    )
    so_far = Window.partitionBy("unit_id", F.year("period_start")).orderBy("period_start")
    cards = months.join(trips, key, "left").withColumn("trips_ytd", F.sum("trips").over(so_far)).where(in_span("period_start", lo, hi))
    scope = F.when(F.col("unit_level") == "8", UR.CREW).otherwise(UR.CITY)
    cards = (
        cards.withColumn("scope", scope).join(devices, ["unit_id", "unit_level"], "left").join(repairs, key, "left")
        .join(supply, [*key, "scope"], "left").join(lines, key, "left")
    )

    def count(name: str) -> Column:
        return F.coalesce(name, F.lit(0)).cast("long").alias(name)

    return cards.select(
        "period_key", "unit_id", "unit_name", "unit_level", count("devices"), count("trips"), count("trips_ytd"), count("tickets"),
        safe_div(F.col("hours"), F.col("tickets")).alias("mean_repair_hours"), "rate", "cumulative",
        *[count(c) for c in ("feeders", "reporting_feeders", "voltage_feeders", "load_feeders")],
    )
