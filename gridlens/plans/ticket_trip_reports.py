"""Repair tickets, breaker trips and supply reliability.

Tickets and trips are attributed to several levels of the organization tree
at once: each fact row is expanded with one ``inline`` of its target units
(province, city, county, crew) and aggregated once for all levels.  Trends
(year to date, previous period, same period last year) are windows and
equi-joins over the aggregated rows, which are small, never over facts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlens.functions import classify
from gridlens.functions.periods import (
    DAY, MONTH, QUARTER, assign_period, day_span, in_span, period_days_any, period_end, py_date,
    py_period_span, stamp_grains,
)
from gridlens.operators import assets as A
from gridlens.operators.hierarchy import province_column, with_unit_info
from gridlens.operators.status import safe_div

# --- tickets ------------------------------------------------------------------------------

TICKET_DIMS = ("stage", "cause", "channel", "flag", "band")


def repair_durations(tickets: DataFrame) -> DataFrame:
    """Per ticket row: hours from report to restoration and the repair-time band."""
    hours = classify.hours_between("reported_at", "restored_at")
    return tickets.select(
        "ticket_id", "stat_date", "reported_at", "restored_at",
        hours.alias("repair_hours"), classify.repair_band(hours).alias("band"),
    )


def ticket_tree_targets(org_units: DataFrame) -> list[Column]:
    """Units of the tree that a ticket row counts under, from its unit's ``own_level`` and ``own_parent``."""
    lvl, parent = F.col("own_level"), F.col("own_parent")
    return [
        province_column(org_units),
        F.when(lvl == "4", F.col("unit_id")).when(lvl == "5", parent),
        F.when(lvl == "5", F.col("unit_id")),
        F.when(lvl == "8", F.col("unit_id")),
    ]


def ticket_summary(tickets: DataFrame, org_units: DataFrame, grain: str, start, end) -> DataFrame:
    """Per period, unit at every level and ticket dimensions: counts, impact and repair times.

    Each ticket row counts under the province; under its unit if that is a
    city, or the unit's parent if it is a county; under its unit if that is a
    county or a crew; and under its crew id, labeled with the crew name as
    given on the ticket.
    """
    lo, hi = py_period_span(grain, start, end)
    rows = tickets.where(in_span("stat_date", lo, hi))
    hours = classify.hours_between("reported_at", "restored_at")
    rows = rows.select(
        "ticket_id", "stat_date", "unit_id", "crew_id", "crew_name", "stage", "cause", "channel", "flag",
        "public_transformers", "customer_transformers", "customers", "crew_duration",
        hours.alias("repair_hours"), classify.repair_band(hours).alias("band"),
    )
    rows = with_unit_info(rows, "unit_id", org_units, "own")
    targets = [F.struct(t.cast("string").alias("target"), F.lit(True).alias("from_tree"),
                        F.lit(None).cast("string").alias("given_name")) for t in ticket_tree_targets(org_units)]
    targets.append(F.struct(F.col("crew_id").alias("target"), F.lit(False).alias("from_tree"),
                            F.col("crew_name").alias("given_name")))
    expanded = rows.select("*", F.inline(F.array(*targets))).where(F.col("target").isNotNull())
    expanded = assign_period(expanded, "stat_date", grain)
    org = A.org_dim(org_units).select(
        F.col("unit_id").alias("target"), F.col("unit_name").alias("t_name"),
        F.col("unit_level").alias("t_level"), F.col("parent_id").alias("t_parent"),
    )
    labeled = expanded.join(org, "target", "left").select(
        "grain", "period_key", F.col("target").alias("unit_id"),
        F.when(F.col("from_tree"), F.col("t_name")).otherwise(F.col("given_name")).alias("unit_name"),
        F.when(F.col("from_tree"), F.col("t_level")).alias("unit_level"),
        F.when(F.col("from_tree"), F.col("t_parent")).alias("parent_id"),
        *TICKET_DIMS, "ticket_id", "public_transformers", "customer_transformers", "customers",
        "crew_duration", "repair_hours",
    )
    keys = ["grain", "period_key", "unit_id", "unit_name", "unit_level", "parent_id", *TICKET_DIMS]
    agg = labeled.groupBy(*keys).agg(
        F.count_distinct("ticket_id").alias("tickets"),
        F.sum("public_transformers").alias("public_transformers"),
        F.sum("customer_transformers").alias("customer_transformers"),
        F.sum("customers").alias("customers"),
        F.sum("crew_duration").alias("crew_hours"),
        F.sum("repair_hours").alias("repair_hours"),
    )
    return agg.select(
        *keys[:2], "unit_id", "unit_name", "unit_level", "parent_id", *TICKET_DIMS, "tickets",
        "public_transformers", "customer_transformers", "customers", "crew_hours",
        safe_div(F.col("crew_hours"), F.col("tickets")).alias("mean_crew_hours"),
        "repair_hours",
        safe_div(F.col("repair_hours"), F.col("tickets")).alias("mean_repair_hours"),
    )


# --- trips --------------------------------------------------------------------------------

TRIP_STATE = "0"  # an open event, i.e. a trip


def _stamped_trips_and_tags(switch_events: DataFrame, switch_tags: DataFrame, spans: dict):
    """Trip events stamped with every grain of ``spans``, and the distinct tagged switch periods."""
    lo, hi = day_span(spans)
    ts_lo, ts_hi = F.lit(lo).cast("timestamp_ntz"), F.lit(hi).cast("timestamp_ntz")
    trips = switch_events.where(
        (F.col("switch_state") == TRIP_STATE) & (F.col("ts") >= ts_lo) & (F.col("ts") < ts_hi)
    ).select("switch_id", "ts", F.to_date("ts").alias("_day"))
    tags = switch_tags.where((F.col("ts") >= ts_lo) & (F.col("ts") < ts_hi)).select(
        "switch_id", F.to_date("ts").alias("_day")
    ).distinct()
    trips = stamp_grains(trips, "_day", spans)
    tag_periods = stamp_grains(tags, "_day", spans).select("switch_id", "grain", "period_key").distinct()
    return trips, tag_periods


def untagged_trip_counts_spans(
    switch_events: DataFrame, switch_tags: DataFrame, switches: DataFrame, feeders: DataFrame, spans: dict,
) -> DataFrame:
    """Untagged trips counted per registered switch and period (column ``n``), with unit, area and line.

    Trips are counted per switch and period before any join, with a partial
    aggregate on the map side, so a switch that trips far more often than the
    others costs one row per map task instead of a skewed join partition.
    """
    trips, tag_periods = _stamped_trips_and_tags(switch_events, switch_tags, spans)
    counts = trips.groupBy("switch_id", "grain", "period_key", "period_start").agg(F.count(F.lit(1)).alias("n"))
    kept = counts.join(tag_periods, ["switch_id", "grain", "period_key"], "left_anti")
    sw = switch_registry(switches)
    lines = A.feeder_registry(feeders).select(
        F.col("asset_id").alias("feeder_id"), "line_type", "length"
    )
    return (
        kept.join(sw, "switch_id", "inner")
        .join(lines, "feeder_id", "left")
        .select(
            "grain", "period_key", "period_start", "switch_id", "n", "unit_id", "rural_flag",
            classify.area_trip("rural_flag").alias("area"), "feeder_id", "line_type", "length",
        )
    )


def untagged_trips_spans(switch_events: DataFrame, switch_tags: DataFrame, spans: dict) -> DataFrame:
    """Trips of the periods of ``spans`` (grain -> ``[start, end)``), minus switches tagged in the same period.

    One tag removes all of the switch's trips of that period, so a month is
    not the sum of its days.  Unknown switches are kept.  Events and tags are
    read once and stamped with every grain.
    """
    trips, tag_periods = _stamped_trips_and_tags(switch_events, switch_tags, spans)
    kept = trips.join(tag_periods, ["switch_id", "grain", "period_key"], "left_anti")
    return kept.select("grain", "period_key", "period_start", "switch_id", "ts")


def untagged_trips(switch_events: DataFrame, switch_tags: DataFrame, grain: str, start, end) -> DataFrame:
    """Untagged trips of the periods of ``grain`` beginning in ``[start, end)``."""
    return untagged_trips_spans(switch_events, switch_tags, {grain: (start, end)})


def switch_registry(switches: DataFrame) -> DataFrame:
    return switches.select("switch_id", "unit_id", "rural_flag", "feeder_id").distinct()


def enriched_trips_spans(
    switch_events: DataFrame, switch_tags: DataFrame, switches: DataFrame, feeders: DataFrame, spans: dict,
) -> DataFrame:
    """Untagged trips of registered switches with unit, area, feeder line type and length."""
    trips = untagged_trips_spans(switch_events, switch_tags, spans)
    sw = switch_registry(switches)
    lines = A.feeder_registry(feeders).select(
        F.col("asset_id").alias("feeder_id"), "line_type", "length"
    )
    return (
        trips.join(sw, "switch_id", "inner")
        .join(lines, "feeder_id", "left")
        .select(
            "grain", "period_key", "period_start", "switch_id", "ts", "unit_id", "rural_flag",
            classify.area_trip("rural_flag").alias("area"), "feeder_id", "line_type", "length",
        )
    )


def enriched_trips(
    switch_events: DataFrame, switch_tags: DataFrame, switches: DataFrame, feeders: DataFrame,
    grain: str, start, end,
) -> DataFrame:
    return enriched_trips_spans(switch_events, switch_tags, switches, feeders, {grain: (start, end)})


def _unit_trips(trips: DataFrame) -> DataFrame:
    """Trip counts per switch and period (column ``n``) summed per period, unit and area; length counts once per trip.

    A registered switch has one unit and area, so its row in a period is counted once and distinct switches add up.
    """
    return trips.groupBy("grain", "period_key", "period_start", "unit_id", "area").agg(
        F.count(F.lit(1)).alias("switches"),
        F.sum("n").alias("trips"),
        F.sum(F.col("length") * F.col("n")).alias("length"),
        *[
            F.sum(F.when(F.col("line_type") == str(k), F.col("n")).otherwise(F.lit(0))).alias(f"trips_type_{k}")
            for k in range(1, 6)
        ],
    )


def with_ratios(
    agg: DataFrame, keys: list[str], cols: list[str], grain: str | None, names: dict[str, str]
) -> DataFrame:
    """Adds previous-period and same-period-last-year ratios of months and quarters for ``cols``.

    ``agg`` has one row per ``keys`` and period.  The row before counts only if
    its period is the one that precedes, so a missing period gives NULL rather
    than reaching further back.  With ``grain`` None the grain is the column
    ``grain``, which must be among ``keys``.
    """
    start = F.col("period_start")
    following = F.date_add(start, period_days_any()) if grain is None else period_end(start, grain)
    in_order = Window.partitionBy(*keys).orderBy("period_start")
    same_month = Window.partitionBy(*keys, F.month(start)).orderBy("period_start")
    ratios = {}
    for kind, window, end in (("prev", in_order, following), ("yoy", same_month, F.add_months(start, 12))):
        adjacent = F.lag(end).over(window) == start
        for c in cols:
            ratio = safe_div(F.col(c).cast("double"), F.lag(c).over(window).cast("double"))
            ratios[names[f"{kind}_{c}"]] = F.when(adjacent, ratio)
    return agg.withColumns(ratios)


def trip_summary_spans(
    switch_events: DataFrame, switch_tags: DataFrame, switches: DataFrame, feeders: DataFrame,
    org_units: DataFrame, spans: dict,
) -> DataFrame:
    """Per period (every grain of ``spans``), unit and area: trips of untagged switches with trends.

    Reads events back to 1 January of the year before each grain's first
    period so year-to-date and both ratios see their history, then keeps the
    requested periods.  Ratios are given for months and quarters only.
    """
    history = {}
    for g, (s, e) in spans.items():
        first, _ = py_period_span(g, s, e)
        history[g] = (py_date(f"{first.year - 1}-01-01"), e)
    trips = _unit_trips(untagged_trip_counts_spans(switch_events, switch_tags, switches, feeders, history))
    trips = with_unit_info(trips, "unit_id", org_units, "own")
    lvl, parent = F.col("own_level"), F.col("own_parent")
    unit_targets = [
        province_column(org_units),
        F.when(lvl == "4", F.col("unit_id")).when(lvl == "5", parent),
        F.when(lvl.isin("5", "8"), F.col("unit_id")),
    ]
    expanded = trips.select(
        "*",
        F.explode(F.array_distinct(F.array_compact(F.array(*[t.cast("string") for t in unit_targets])))).alias("target"),
    ).select(
        "*", F.explode(F.array(F.col("area"), F.lit(classify.AREA_ALL))).alias("area_x")
    )
    keys = ["grain", "period_key", "period_start", "target", "area_x"]
    sums = ["switches", "trips", *[f"trips_type_{k}" for k in range(1, 6)]]
    agg = expanded.groupBy(*keys).agg(
        *[F.sum(c).alias(c) for c in sums], safe_div(F.sum("trips").cast("double"), F.sum("length")).alias("trips_per_length"))
    agg = agg.withColumnRenamed("target", "unit_id").withColumnRenamed("area_x", "area")
    ykeys = ["grain", "unit_id", "area"]
    ytd_window = Window.partitionBy(*ykeys, F.year("period_start")).orderBy("period_start").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    agg = agg.withColumn("trips_ytd", F.sum("trips").over(ytd_window))
    names = {
        "prev_switches": "prev_ratio_switches", "prev_trips": "prev_ratio_trips",
        "prev_trips_per_length": "prev_ratio_per_length", "yoy_switches": "yoy_ratio_switches",
        "yoy_trips": "yoy_ratio_trips", "yoy_trips_per_length": "yoy_ratio_per_length",
    }
    if any(g in (MONTH, QUARTER) for g in spans):
        agg = with_ratios(agg, ykeys, ["switches", "trips", "trips_per_length"], None, names)
        ratio_grain = F.col("grain").isin(MONTH, QUARTER)
        for n in names.values():
            agg = agg.withColumn(n, F.when(ratio_grain, F.col(n)))
    else:
        for n in names.values():
            agg = agg.withColumn(n, F.lit(None).cast("double"))
    wanted = None
    for g, (s, e) in spans.items():
        c = (F.col("grain") == g) & in_span("period_start", s, e)
        wanted = c if wanted is None else wanted | c
    agg = agg.where(wanted)
    org = A.org_dim(org_units).select("unit_id", "unit_name", "unit_level")
    return agg.join(org, "unit_id", "left").select(
        "grain", "period_key", "period_start", "unit_id", "unit_name", "unit_level", "area", "switches",
        "trips", "trips_per_length", *[f"trips_type_{n}" for n in range(1, 6)], "trips_ytd",
        "prev_ratio_switches", "prev_ratio_trips", "prev_ratio_per_length", "yoy_ratio_switches",
        "yoy_ratio_trips", "yoy_ratio_per_length",
    )


def trip_summary(
    switch_events: DataFrame, switch_tags: DataFrame, switches: DataFrame, feeders: DataFrame,
    org_units: DataFrame, grain: str, start, end,
) -> DataFrame:
    """Per period of ``grain`` beginning in ``[start, end)``, unit and area: trips with trends."""
    return trip_summary_spans(switch_events, switch_tags, switches, feeders, org_units, {grain: (start, end)})


def trip_year_to_date(
    switch_events: DataFrame, switch_tags: DataFrame, switches: DataFrame, feeders: DataFrame, start, end
) -> DataFrame:
    """Per switch unit and month: trips and the running total since January."""
    trips = untagged_trip_counts_spans(switch_events, switch_tags, switches, feeders, {MONTH: (start, end)})
    agg = trips.groupBy("unit_id", "period_key", "period_start").agg(F.sum("n").alias("trips"))
    w = Window.partitionBy("unit_id", F.year("period_start")).orderBy("period_start").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return agg.select(
        "unit_id", F.col("period_key").alias("month"), "trips", F.sum("trips").over(w).alias("trips_ytd")
    )


def trip_period_ratios(
    switch_events: DataFrame, switch_tags: DataFrame, switches: DataFrame, feeders: DataFrame,
    grain: str, start, end,
) -> DataFrame:
    """Per switch unit and month or quarter: trips, switches and their period ratios."""
    if grain not in (MONTH, QUARTER):
        raise ValueError("period ratios are defined for month and quarter")
    trips = untagged_trip_counts_spans(switch_events, switch_tags, switches, feeders, {grain: (start, end)})
    agg = trips.groupBy("unit_id", "grain", "period_key", "period_start").agg(
        F.sum("n").alias("trips"), F.count_distinct("switch_id").alias("switches")
    )
    names = {
        "prev_trips": "prev_ratio_trips", "prev_switches": "prev_ratio_switches",
        "yoy_trips": "yoy_ratio_trips", "yoy_switches": "yoy_ratio_switches",
    }
    out = with_ratios(agg, ["unit_id"], ["trips", "switches"], grain, names)
    return out.select(
        "unit_id", "grain", "period_key", "trips", "switches", "prev_ratio_trips", "prev_ratio_switches",
        "yoy_ratio_trips", "yoy_ratio_switches",
    )


# --- devices and reliability ---------------------------------------------------------------


def transformer_targets(transformers: DataFrame, org_units: DataFrame) -> DataFrame:
    """Each registered transformer once per unit it counts under (levels 3, 4, 5 and 8) and area."""
    t = A.transformer_assets(transformers).select("asset_id", "city_id", "crew_id", "rural_flag")
    t = with_unit_info(t, "city_id", org_units, "city")
    t = with_unit_info(t, "crew_id", org_units, "crew")
    targets = [
        ("3", province_column(org_units)),
        ("4", F.when(F.col("city_level") == "4", F.col("city_id")).when(F.col("city_level") == "5", F.col("city_parent"))),
        ("5", F.when(F.col("crew_level") == "5", F.col("crew_id")).when(F.col("crew_level") == "8", F.col("crew_parent"))),
        ("8", F.when(F.col("crew_level") == "8", F.col("crew_id"))),
    ]
    structs = [F.struct(F.lit(lv).alias("unit_level"), e.cast("string").alias("unit_id")) for lv, e in targets]
    expanded = t.select("asset_id", "rural_flag", F.inline(F.array(*structs))).where(F.col("unit_id").isNotNull())
    return expanded.select(
        "asset_id", "unit_id", "unit_level",
        F.explode(F.array(classify.area_trip("rural_flag"), F.lit(classify.AREA_ALL))).alias("area"),
    )


def device_population(transformers: DataFrame, org_units: DataFrame) -> DataFrame:
    """Distinct registered transformers per unit at levels 3, 4, 5 and 8 and per area."""
    expanded = transformer_targets(transformers, org_units)
    return expanded.groupBy("unit_id", "unit_level", "area").agg(F.count_distinct("asset_id").alias("devices"))


def supply_reliability(
    outages: DataFrame, transformers: DataFrame, org_units: DataFrame, grain: str, start, end
) -> DataFrame:
    """Supply availability per unit, area and period, with its cumulative value since 1 January.

    rate = round(100 * (1 - outage / devices / hours), 5); the cumulative
    value weights each period's rate by its hours, over the periods of the
    same year up to this one.
    """
    if grain not in (DAY, MONTH):
        raise ValueError("outage hours are kept per day and per month")
    lo, hi = py_period_span(grain, start, end)
    hist_lo = py_date(f"{lo.year}-01-01")
    rows = outages.where((F.col("grain") == grain) & in_span("period_start", hist_lo, hi)).select(
        "unit_id", "area", "scope", "grain", "period_start", "planned", "unplanned", "fault"
    ).distinct()
    summed = rows.groupBy("unit_id", "area", "scope", "grain", "period_start").agg(
        F.sum("planned").alias("planned"), F.sum("unplanned").alias("unplanned"), F.sum("fault").alias("fault")
    )
    levels = A.org_dim(org_units).select("unit_id", "unit_level")
    pop = device_population(transformers, org_units)
    joined = summed.join(levels, "unit_id", "inner").join(pop, ["unit_id", "unit_level", "area"], "inner")
    outage = F.col("planned") + F.col("unplanned") + F.col("fault")
    hours = (F.datediff(period_end("period_start", grain), F.col("period_start")) * 24).cast("double")
    base = joined.select(
        "grain", "scope", "unit_id", "area", "period_start", "devices",
        outage.alias("outage"), hours.alias("hours"),
    ).withColumn(
        # in decimal, so that a rate ending in a half rounds away from zero as written
        "rate",
        F.round(
            F.lit(100).cast("decimal(38,10)")
            - F.col("outage").cast("decimal(30,10)") * F.lit(100) / F.col("devices") / F.col("hours").cast("decimal(12,2)"),
            5,
        ).cast("double"),
    )
    w = Window.partitionBy("grain", "scope", "unit_id", "area", F.year("period_start")).orderBy(
        "period_start"
    ).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    weighted = F.sum(F.when(F.col("rate").isNotNull(), F.col("rate") * F.col("hours"))).over(w)
    weight = F.sum(F.when(F.col("rate").isNotNull(), F.col("hours"))).over(w)
    out = base.withColumn("cumulative", F.when(F.col("rate").isNotNull(), weighted / weight))
    out = out.where(in_span("period_start", lo, hi))
    return assign_period(out.drop("grain"), "period_start", grain).select(
        "grain", "scope", "unit_id", "area", "period_start", "period_key", "devices", "outage", "hours",
        "rate", "cumulative",
    )
