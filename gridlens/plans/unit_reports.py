"""Unit-level reports: telemetry completeness, alarm summaries per unit and
alarm breakdowns by capacity band.

Every report here follows one plan:

1. reduce facts per device (or asset) and period with built-in aggregates;
2. join the asset-to-unit table (each asset under its unit and the unit's
   parent, one ``explode``; at most two rows per asset);
3. aggregate per unit group;
4. attach populations, which come from the registries alone, and a spine of
   groups by periods (generated per group row, never a cross join), so that
   groups without facts still report.

Group columns may hold NULL (a feeder without a line type forms its own
group); those joins are null-safe.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlens.functions import classify
from gridlens.functions.periods import (
    DAY, assign_period, day_span, in_span, period_days_any, period_key_any, period_list, stamp_grains,
)
from gridlens.operators import alarms as AL
from gridlens.operators import assets as A
from gridlens.operators.hierarchy import province_column, unit_and_parent
from gridlens.operators.status import SAMPLES_PER_DAY

CITY, CREW = "city", "crew"
CHANNELS = ("ua", "ub", "uc", "ia", "ib", "ic", "pf", "p", "q")
# source column of each channel in each telemetry table; pf has no source
FEEDER_CHANNEL_SOURCE = {"ua": "uab", "ub": "ubc", "uc": "uca", "ia": "ia", "ib": "ib", "ic": "ic", "p": "p", "q": "q"}
TRANSFORMER_CHANNEL_SOURCE = {"ua": "ua", "ub": "ub", "uc": "uc", "ia": "ia", "ib": "ib", "ic": "ic", "p": "p", "q": "q"}
GROUP = ["scope", "unit_id", "unit_name", "unit_level", "class_value", "area"]
GROUP_KEYS = ["scope", "unit_id", "class_value", "area"]


def _union(frames):
    return reduce(lambda a, b: a.unionByName(b), frames)


def join_null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL matches NULL; keeps the left key columns.

    Spark plans ``<=>`` keys as an ordinary hash or sort-merge join.
    """
    r = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = [F.col(k).eqNullSafe(F.col(f"_r_{k}")) for k in keys]
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])


def share(affected: Column, registered: Column) -> Column:
    """round(affected * 100 / registered, 2), halves away from zero, NULL without a population."""
    num = affected.cast("decimal(20,0)") * F.lit(100)
    q = F.when(registered.isNotNull() & (registered != 0), num / registered.cast("decimal(20,0)"))
    # most groups have no alarm of most kinds, and dividing decimals is slow
    none = (affected == 0) & (registered != 0)
    return F.when(none, F.lit(0).cast("decimal(10,2)")).otherwise(F.round(q, 2).cast("decimal(10,2)"))


# --- assets by unit ---------------------------------------------------------------------------


def feeder_units(feeders: DataFrame, org_units: DataFrame, scope: str, known_only: bool = False) -> DataFrame:
    """Feeders with a rural flag under their city (or crew) and its parent.

    Columns: scope, asset_id, unit_id, unit_name, unit_level, class_value (line type), area, rating.
    """
    src = "city_id" if scope == CITY else "crew_id"
    reg = A.feeder_registry(feeders).where(F.col("rural_flag").isNotNull()).select(
        F.lit(scope).alias("scope"), "asset_id", F.col(src).alias("_src"), F.col("line_type").alias("class_value"),
        classify.area_alarm("rural_flag").alias("area"), "rating",
    )
    return unit_and_parent(reg, "_src", org_units, known_only).drop("_src")


def transformer_units(transformers: DataFrame, org_units: DataFrame, scope: str, known_only: bool = True) -> DataFrame:
    """Transformers with a rural flag under their city (or crew) and its parent; class is ownership."""
    src = "city_id" if scope == CITY else "crew_id"
    reg = A.transformer_assets(transformers).where(F.col("rural_flag").isNotNull()).select(
        F.lit(scope).alias("scope"), "asset_id", F.col(src).alias("_src"),
        classify.ownership("ownership_code").alias("class_value"),
        classify.area_alarm("rural_flag").alias("area"), "rating",
    )
    return unit_and_parent(reg, "_src", org_units, known_only).drop("_src")


def populations(asset_units: DataFrame, links: DataFrame) -> DataFrame:
    """Per unit group: registered assets and distinct metering ids linked to them."""
    registered = asset_units.groupBy(*GROUP).agg(F.count_distinct("asset_id").alias("registered"))
    mapped = (
        asset_units.select(*GROUP, "asset_id").join(links, "asset_id", "inner")
        .select(*GROUP, "metering_id").distinct()
        .groupBy(*GROUP).agg(F.count("*").alias("mapped"))
    )
    return join_null_safe(registered, mapped.drop("unit_name", "unit_level"), GROUP_KEYS, "left").select(
        *GROUP, "registered", F.coalesce("mapped", F.lit(0)).cast("long").alias("mapped")
    )


def reporting_assets(asset_units: DataFrame, asset_periods: DataFrame) -> DataFrame:
    """Per period and unit group: distinct assets with a reading.

    ``asset_periods`` holds distinct (asset_id, grain, period_start) rows.
    """
    return (
        asset_periods.join(asset_units.select(*GROUP_KEYS, "asset_id"), "asset_id", "inner")
        .groupBy("grain", "period_start", *GROUP_KEYS).agg(F.count(F.lit(1)).alias("reporting"))
    )


# --- completeness -----------------------------------------------------------------------------


def completeness(
    kind: str, asset_units: DataFrame, links: DataFrame, readings: DataFrame, spans: dict,
    daily_sums: bool = False,
) -> DataFrame:
    """Per period (of every grain in ``spans``) and unit group: populations and, for each
    channel, devices with data (``d_``) and samples received (``s_``); see ``by_channel``.

    ``asset_units`` may hold several scopes (column ``scope``); ``readings``
    is the raw telemetry table of ``kind``.  For feeders the device is the
    feeder itself (matched by asset id, mapped or not); for transformers it
    is each linked meter.

    By default a period is measured as a whole: devices with data anywhere in
    it, assets reporting anywhere in it.  With ``daily_sums`` the result is
    what summing the daily reports gives: per-day device counts are summed
    over the period's days and ``reporting`` is that of the period's last day;
    it is computed from the days with data only, never from a
    groups-by-days table.
    """
    lo, hi = day_span(spans)
    source = FEEDER_CHANNEL_SOURCE if kind == A.FEEDER else TRANSFORMER_CHANNEL_SOURCE
    dev_col = "asset_id" if kind == A.FEEDER else "metering_id"
    rows = readings.where(in_span("dt", lo, hi)).select(F.col(dev_col).alias("device_id"), "dt", *set(source.values()))
    per_day = rows.groupBy("device_id", "dt").agg(*[F.count(src).alias(f"n_{ch}") for ch, src in source.items()])
    if kind == A.FEEDER:
        dev_assets = asset_units.select("asset_id").distinct().withColumn("device_id", F.col("asset_id"))
    else:
        dev_assets = links.select("asset_id", F.col("metering_id").alias("device_id"))
    pkeys = ["grain", "period_start", *GROUP_KEYS]

    def grouped_by(rows_, time_keys):
        g = rows_.join(dev_assets, "device_id", "inner").join(
            asset_units.select(*GROUP_KEYS, "asset_id"), "asset_id", "inner"
        )
        keys = [*time_keys, *GROUP_KEYS]
        # a meter linked to two assets of one group counts once
        per_dev = g.groupBy(*keys, "device_id").agg(*[F.max(f"n_{ch}").alias(f"n_{ch}") for ch in source])
        coll = per_dev.groupBy(*keys).agg(
            *[F.count_if(F.col(f"n_{ch}") > 0).alias(f"d_{ch}") for ch in source],
            *[F.sum(f"n_{ch}").alias(f"s_{ch}") for ch in source],
        )
        rep = g.select(*keys, "asset_id").distinct().groupBy(*keys).agg(F.count("*").alias("reporting"))
        return coll.join(rep, keys, "inner")

    if daily_sums:
        per_group_day = grouped_by(per_day, ["dt"])
        stamped = stamp_grains(per_group_day, "dt", spans)
        last_day = F.date_sub(F.date_add(F.col("period_start"), period_days_any()), 1)
        stats = stamped.groupBy(*pkeys).agg(
            *[F.sum(f"d_{ch}").alias(f"d_{ch}") for ch in source],
            *[F.sum(f"s_{ch}").alias(f"s_{ch}") for ch in source],
            F.max(F.when(F.col("dt") == last_day, F.col("reporting"))).alias("reporting"),
        )
    else:
        if len(spans) == 1 and DAY in spans:
            per_device = stamp_grains(per_day, "dt", spans).drop("dt", "period_key")
        else:
            per_device = stamp_grains(per_day, "dt", spans).groupBy("device_id", "grain", "period_start").agg(
                *[F.sum(f"n_{ch}").alias(f"n_{ch}") for ch in source]
            )
        stats = grouped_by(per_device, ["grain", "period_start"])

    pops = populations(asset_units, links)
    spine = pops.select("*", F.inline(period_list(spans)))
    out = join_null_safe(spine, stats, pkeys, "left")
    return out.select(
        "scope", "grain", period_key_any().alias("period_key"), "period_start", *GROUP[1:],
        "registered", "mapped", F.coalesce("reporting", F.lit(0)).cast("long").alias("reporting"),
        (F.lit(SAMPLES_PER_DAY) * period_days_any() * F.col("mapped")).cast("long").alias("expected"),
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for ch in source for c in (f"d_{ch}", f"s_{ch}")],
    )


def by_channel(groups: DataFrame) -> DataFrame:
    """One row per channel from each row of ``completeness``."""
    none = F.lit(0).cast("long")
    structs = [
        F.struct(
            F.lit(ch).alias("channel"),
            *[(F.col(f"{c}_{ch}") if f"{c}_{ch}" in groups.columns else none).alias(name)
              for c, name in (("d", "collected_devices"), ("s", "collected_samples"))],
        )
        for ch in CHANNELS
    ]
    return groups.select(
        "scope", "grain", "period_key", "period_start", *GROUP[1:], "registered", "mapped", "reporting", "expected",
        F.inline(F.array(*structs)),
    )


def _asset_units(kind, scope, feeders, transformers, org_units, known_only=None):
    if kind == A.FEEDER:
        return feeder_units(feeders, org_units, scope, False if known_only is None else known_only)
    return transformer_units(transformers, org_units, scope, True if known_only is None else known_only)


def _links(kind, meter_links, asset_units):
    return A.links(meter_links, kind).join(asset_units.select("asset_id").distinct(), "asset_id", "left_semi")


def completeness_report(
    kind: str, scopes, feeders: DataFrame | None, transformers: DataFrame | None, meter_links: DataFrame,
    org_units: DataFrame, readings: DataFrame, spans: dict, daily_sums: bool = False,
) -> DataFrame:
    """Completeness of one asset kind for the given scopes and grains, per channel."""
    return by_channel(completeness_groups(
        kind, scopes, feeders, transformers, meter_links, org_units, readings, spans, daily_sums))


def completeness_groups(
    kind: str, scopes, feeders: DataFrame | None, transformers: DataFrame | None, meter_links: DataFrame,
    org_units: DataFrame, readings: DataFrame, spans: dict, daily_sums: bool = False,
) -> DataFrame:
    """The rows of ``completeness_report`` before each is given its channels."""
    scopes = [scopes] if isinstance(scopes, str) else list(scopes)
    au = _union([_asset_units(kind, sc, feeders, transformers, org_units) for sc in scopes])
    return completeness(kind, au, _links(kind, meter_links, au), readings, spans, daily_sums)


ROLLUP_COLUMNS = (
    "scope", "grain", "period_key", "period_start", "unit_id", "unit_name", "unit_level", None, "area", "channel",
    "registered", "mapped", "reporting", "expected", "collected_devices", "collected_samples",
)


def completeness_rollup_from_readings(
    kind: str, feeders, transformers, meter_links, org_units, readings, spans: dict
) -> DataFrame:
    """Completeness rollup of both scopes straight from readings.

    Equal to summing the daily reports of every day of each period (the daily
    reports hold every group on every day, so the latest day with rows is the
    period's last day), without building the groups-by-days table.
    """
    class_name = "line_type" if kind == A.FEEDER else "ownership"
    df = completeness_report(kind, (CITY, CREW), feeders, transformers, meter_links, org_units, readings, spans,
                             daily_sums=True)
    return df.select(*[F.col("class_value").alias(class_name) if c is None else F.col(c) for c in ROLLUP_COLUMNS])


def feeder_completeness_days(feeders, org_units, meter_links, feeder_readings, scopes, start, end) -> DataFrame:
    """Daily feeder completeness of one or more scopes (column ``scope`` kept)."""
    df = completeness_report(A.FEEDER, scopes, feeders, None, meter_links, org_units, feeder_readings,
                             {DAY: (start, end)})
    return _daily_with_scope(df, "line_type")


def _daily_with_scope(df: DataFrame, class_name: str) -> DataFrame:
    return df.select(
        "scope", F.col("period_start").alias("day"), "period_key", "unit_id", "unit_name", "unit_level",
        F.col("class_value").alias(class_name), "area", "channel", "registered", "mapped", "reporting", "expected",
        "collected_devices", "collected_samples",
    )


def completeness_day_rows(groups: DataFrame, class_name: str) -> DataFrame:
    """The daily completeness report of one scope from its ``completeness_groups``."""
    return _daily_with_scope(by_channel(groups), class_name).drop("scope")


def transformer_completeness_days(transformers, org_units, meter_links, transformer_readings, scopes, start, end):
    """Daily transformer completeness of one or more scopes (column ``scope`` kept)."""
    df = completeness_report(A.TRANSFORMER, scopes, None, transformers, meter_links, org_units,
                             transformer_readings, {DAY: (start, end)})
    return _daily_with_scope(df, "ownership")


def feeder_completeness(feeders, org_units, meter_links, feeder_readings, scope, start, end) -> DataFrame:
    return feeder_completeness_days(feeders, org_units, meter_links, feeder_readings, scope, start, end).drop("scope")


def transformer_completeness(transformers, org_units, meter_links, transformer_readings, scope, start, end):
    return transformer_completeness_days(
        transformers, org_units, meter_links, transformer_readings, scope, start, end
    ).drop("scope")


def completeness_rollup(daily_by_scope: DataFrame, spans: dict, class_name: str) -> DataFrame:
    """Sum daily completeness rows (column ``scope`` tags city and crew) into the periods of ``spans``.

    Populations (registered, mapped, reporting) come from the latest day of
    the period that has any row of the scope; groups absent that day are
    dropped.  Expected and collected counts are summed over all days.
    """
    return completeness_rollup_rows(completeness_rollup_groups(daily_by_scope, spans, class_name), class_name)


def completeness_rollup_rows(groups: DataFrame, class_name: str) -> DataFrame:
    """The completeness rollup from its ``completeness_rollup_groups``."""
    # a channel without any row has no sums
    rows = by_channel(groups).where(F.col("collected_devices").isNotNull())
    return rows.select(*[F.col("class_value").alias(class_name) if c is None else F.col(c) for c in ROLLUP_COLUMNS])


def completeness_rollup_groups(daily_by_scope: DataFrame, spans: dict, class_name: str) -> DataFrame:
    """The rows of ``completeness_rollup`` before each is given its channels; all days of a group have the same channels."""
    # as one value, whose null parts match each other, the keys serve the sums and their join in the same shuffle
    keys = F.struct("scope", "grain", "period_key", "period_start", "unit_id", F.col(class_name).alias("class_value"), "area").alias("keys")
    rows = daily_by_scope.drop("period_key")
    # the periods of the few days are found once and not for every row
    days = stamp_grains(rows.select("scope", "day").distinct(), "day", spans)
    sums = rows.join(F.broadcast(days), ["scope", "day"]).groupBy(keys).agg(
        F.sum("expected").alias("expected"),
        *[F.sum(F.when(F.col("channel") == ch, F.col(c))).alias(f"{c[10]}_{ch}")
          for ch in CHANNELS for c in ("collected_devices", "collected_samples")],
    )
    # names and populations are read from the latest days alone, so the sums over all days carry plain numbers
    latest = days.groupBy("scope", "grain", "period_key", "period_start").agg(F.max("day").alias("day"))
    last = rows.join(F.broadcast(latest), ["scope", "day"], "inner").groupBy(keys).agg(
        F.max(F.struct("unit_name", "unit_level", "registered", "mapped", "reporting")).alias("last")
    )
    # every channel of a group expects the same samples
    channels = reduce(lambda a, b: a + b, [F.col(f"d_{ch}").isNotNull().cast("int") for ch in CHANNELS])
    sums = sums.withColumn("expected", (F.col("expected") / channels).cast("long"))
    return last.join(sums, "keys").select("keys.*", "last.*", *sums.columns[1:])


# --- unit alarm summaries -----------------------------------------------------------------------


def feeder_unit_alarms(
    feeders: DataFrame, org_units: DataFrame, meter_links: DataFrame, feeder_readings: DataFrame,
    alarms: DataFrame, scope: str, spans: dict,
) -> DataFrame:
    """Per period (every grain in ``spans``), unit group and item: populations,
    affected feeders, share, occurrences and duration."""
    return unit_alarm_items(feeder_alarm_groups(
        feeders, org_units, meter_links, feeder_readings, alarms, scope, spans))


def feeder_alarm_groups(
    feeders: DataFrame, org_units: DataFrame, meter_links: DataFrame, feeder_readings: DataFrame,
    alarms: DataFrame, scope: str, spans: dict,
) -> DataFrame:
    """The rows of ``feeder_unit_alarms`` before each is given its items: found items are in the map ``by_item``."""
    au = feeder_units(feeders, org_units, scope, known_only=False)
    lk = _links(A.FEEDER, meter_links, au)
    lo, hi = day_span(spans)
    pops = populations(au, lk)

    days = feeder_readings.where(in_span("dt", lo, hi)).select("asset_id", "dt").distinct()
    asset_periods = stamp_grains(days, "dt", spans).select("asset_id", "grain", "period_start").distinct()
    reporting = reporting_assets(au, asset_periods)

    clean = AL.clean_alarms_spans(alarms, A.FEEDER, spans)
    keys = ["grain", "period_start", *GROUP_KEYS]
    out = join_null_safe(pops.select("*", F.inline(period_list(spans))), reporting, keys, "left")
    per_asset = clean.select(
        "asset_id", "grain", "period_start", "occurrences", "duration",
        F.explode(AL.items_of(F.col("code"), F.col("severity"), True)).alias("item"),
    ).groupBy("grain", "period_start", "asset_id", "item").agg(
        F.sum("occurrences").alias("occ"), F.sum("duration").alias("dur")
    )
    stats = per_asset.join(au.select(*GROUP_KEYS, "asset_id"), "asset_id", "inner").groupBy(*keys, "item").agg(
        F.count("*").alias("affected"), F.sum("occ").alias("occ"), F.sum("dur").alias("dur")
    )
    # a group's few items travel as one row, so that the joins see groups and not every item of each
    by_item = F.map_from_entries(F.collect_list(F.struct("item", F.struct("affected", "occ", "dur")))).alias("by_item")
    return join_null_safe(out, stats.groupBy(*keys).agg(by_item), keys, "left").select(
        "grain", period_key_any().alias("period_key"),
        "unit_id", "unit_name", "unit_level", F.col("class_value").alias("line_type"), "area",
        "registered", "mapped", F.coalesce("reporting", F.lit(0)).cast("long").alias("reporting"), "by_item",
    )


def unit_alarm_items(groups: DataFrame) -> DataFrame:
    """One row per item from each row of ``feeder_alarm_groups``."""
    items = F.array(*[F.lit(i) for i in AL.unit_items(with_severity_items=True)])
    out = groups.select("*", F.explode(items).alias("item"))
    out = out.select("*", F.try_element_at("by_item", F.col("item")).alias("found")).select("*", "found.*")
    affected = F.coalesce("affected", F.lit(0)).cast("long")
    code_item = AL.is_code_item(F.col("item"))
    return out.select(
        "grain", "period_key", "unit_id", "unit_name", "unit_level", "line_type", "area", "item",
        "registered", "mapped", "reporting",
        affected.alias("affected"), share(affected, F.col("registered")).alias("share"),
        F.when(code_item, F.col("occ")).cast("long").alias("occurrences"),
        F.when(code_item, F.col("dur")).cast("double").alias("duration"),
    )


def transformer_population_lookup(
    transformers: DataFrame, meter_links: DataFrame, org_units: DataFrame, spans: dict
) -> DataFrame:
    """Registered transformers per scope, unit, ownership, area and period.

    This is the ``registered`` column of the completeness reports: it comes
    from the registry alone and is the same on every day, so the latest-day
    value of a completeness rollup equals it.
    """
    au = _union([transformer_units(transformers, org_units, sc, known_only=True) for sc in (CITY, CREW)])
    pops = populations(au, _links(A.TRANSFORMER, meter_links, au))
    out = pops.select(
        "scope", "unit_id", F.col("class_value").alias("ownership"), "area", "registered",
        F.inline(period_list(spans)),
    )
    return out.select("scope", "grain", period_key_any().alias("period_key"), "unit_id", "ownership", "area", "registered")


def transformer_unit_alarms(
    clean: DataFrame, org_units: DataFrame, registered: DataFrame, scope: str
) -> DataFrame:
    """Per period, unit, level label, ownership, area with an alarm, and item.

    ``clean`` holds the counted transformer alarm rows of the periods (with
    period columns); ``registered`` has columns scope, grain, period_key,
    unit_id, ownership, area, registered (from completeness rows or the
    population lookup).  City scope counts a row under the province ('3'),
    the parent of its unit ('4') and its unit ('5'); crew scope under the
    crew named on the row ('8').
    """
    if scope == CITY:
        parents = A.org_dim(org_units).select(F.col("unit_id").alias("_u"), F.col("parent_id").alias("_parent"))
        rows = clean.join(parents, clean["unit_id"] == F.col("_u"), "left")
        targets = [
            ("3", province_column(org_units), CITY),
            ("4", F.when(F.col("unit_id").isNotNull(), F.col("_parent")), CITY),
            ("5", F.col("unit_id"), CREW),
        ]
    else:
        rows = clean
        targets = [("8", F.col("crew_id"), CREW)]
    structs = [
        F.struct(F.lit(lv).alias("t_level"), e.cast("string").alias("t_unit"), F.lit(sc).alias("t_scope"))
        for lv, e, sc in targets
    ]
    exploded = rows.select(
        "grain", "period_key", "asset_id", "code", "severity", "occurrences", "duration", "ownership", "area",
        F.inline(F.array(*structs)),
    ).where(F.col("t_unit").isNotNull())
    gkeys = ["grain", "period_key", "t_unit", "t_level", "t_scope", "ownership", "area"]
    groups = exploded.select(*gkeys).distinct()
    per_asset = exploded.select(
        *gkeys, "asset_id", "occurrences", "duration",
        F.explode(AL.items_of(F.col("code"), F.col("severity"), False)).alias("item"),
    ).groupBy(*gkeys, "item", "asset_id").agg(F.sum("occurrences").alias("occ"), F.sum("duration").alias("dur"))
    stats = per_asset.groupBy(*gkeys, "item").agg(
        F.count("*").alias("affected"), F.sum("occ").alias("occ"), F.sum("dur").alias("dur")
    )
    items = AL.unit_items(with_severity_items=False)
    spine = groups.select("*", F.explode(F.array(*[F.lit(i) for i in items])).alias("item"))
    out = join_null_safe(spine, stats, gkeys + ["item"], "left")
    reg = registered.select(
        F.col("scope").alias("t_scope"), "grain", "period_key", F.col("unit_id").alias("t_unit"), "ownership", "area",
        "registered",
    ).distinct()
    out = join_null_safe(out, reg, ["t_scope", "grain", "period_key", "t_unit", "ownership", "area"], "left")
    names = A.org_dim(org_units).select(F.col("unit_id").alias("t_unit"), "unit_name")
    out = out.join(names, "t_unit", "left")
    affected = F.coalesce("affected", F.lit(0)).cast("long")
    code_item = AL.is_code_item(F.col("item"))
    return out.select(
        "grain", "period_key", F.col("t_unit").alias("unit_id"), "unit_name", F.col("t_level").alias("unit_level"),
        "ownership", "area", "item", F.col("registered").cast("long").alias("registered"), affected.alias("affected"),
        share(affected, F.col("registered")).alias("share"),
        F.when(code_item, F.col("occ")).cast("long").alias("occurrences"),
        F.when(code_item, F.col("dur")).cast("double").alias("duration"),
    )


# --- breakdown by capacity band -----------------------------------------------------------------


def alarm_breakdown(
    kind: str, feeders: DataFrame | None, transformers: DataFrame | None, meter_links: DataFrame,
    org_units: DataFrame, alarms: DataFrame, spans: dict,
) -> DataFrame:
    """Per scope, period (every grain in ``spans``), unit, area, class, capacity band,
    code and severity with an alarm."""
    class_name = "line_type" if kind == A.FEEDER else "ownership"
    clean = AL.clean_alarms_spans(alarms, kind, spans)
    per_asset = clean.select(
        "grain", "period_key", "asset_id", "severity", "occurrences", "duration",
        F.explode(F.array_compact(F.array(F.col("code"), AL.family_of("code")))).alias("code"),
    ).groupBy("grain", "period_key", "asset_id", "code", "severity").agg(
        F.sum("occurrences").alias("occ"), F.sum("duration").alias("dur")
    )
    au = _union([
        _asset_units(kind, sc, feeders, transformers, org_units, known_only=True) for sc in (CITY, CREW)
    ]).withColumn("band", classify.capacity_band("rating"))
    bkeys = ["scope", "unit_id", "class_value", "area", "band"]
    linked = A.links(meter_links, kind).select("asset_id").distinct().withColumn("_linked", F.lit(True))
    # one row per asset and unit, so plain counts are distinct counts (no Expand)
    denom = au.select(*bkeys, "asset_id").distinct().join(linked, "asset_id", "left").groupBy(*bkeys).agg(
        F.count(F.lit(1)).alias("registered"),
        F.count_if(F.coalesce(F.col("_linked"), F.lit(False))).alias("mapped_assets"),
    )
    stats = per_asset.join(au.select(*bkeys, "asset_id"), "asset_id", "inner").groupBy(
        "grain", "period_key", *bkeys, "code", "severity"
    ).agg(F.count("*").alias("affected"), F.sum("occ").alias("occ"), F.sum("dur").alias("dur"))
    out = join_null_safe(stats, denom, bkeys, "inner")
    names = A.org_dim(org_units).select("unit_id", "unit_name")
    out = out.join(names, "unit_id", "left")
    return out.select(
        "scope", "grain", "period_key", "unit_id", "unit_name", "area",
        F.col("class_value").alias(class_name), "band", "code", "severity", "registered", "mapped_assets",
        F.col("affected").cast("long").alias("affected"), share(F.col("affected"), F.col("registered")).alias("share"),
        F.col("occ").cast("long").alias("occurrences"), F.col("dur").cast("double").alias("duration"),
    )
