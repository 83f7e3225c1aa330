"""Asset registries, the metering crosswalk and the organization tree.

Registries hold the current state of each asset.  They are deduplicated here
once, so every report counts an asset once:

* feeders: repeated rows with the same ``asset_id`` are exact copies;
* transformers: two registries (pole-mounted and in-station) stored in one
  table with a ``mount`` column; an asset listed in both has the same
  attributes in each.

The organization tree is small and does not grow with the data (a few hundred
to a few thousand units), so it is the one dimension this package broadcasts
by hint, and only after checking its row count against ``ORG_BROADCAST_MAX_ROWS``;
a larger tree is joined like any other table.  Registries grow with the data
and are left to adaptive query execution, which broadcasts them only when
their measured size is under ``spark.sql.autoBroadcastJoinThreshold``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.functions import classify

FEEDER, TRANSFORMER = "feeder", "transformer"

FEEDER_COLUMNS = (
    "asset_id", "name", "city_id", "crew_id", "rural_flag", "line_type", "rating", "length",
    "voltage_class", "commissioned_at",
)
TRANSFORMER_COLUMNS = (
    "asset_id", "name", "city_id", "crew_id", "rural_flag", "ownership_code", "rating",
    "voltage_class", "run_state", "commissioned_at",
)


def org_dim(org_units: DataFrame) -> DataFrame:
    """The organization tree. Spark broadcasts it in joins while its size allows."""
    return org_units.select("unit_id", "unit_name", "unit_level", "parent_id", "parent_name")


def feeder_registry(feeders: DataFrame) -> DataFrame:
    """Distinct registered feeders (repeated registry rows are exact copies)."""
    return feeders.select(*FEEDER_COLUMNS).distinct()


def transformer_assets(transformers: DataFrame) -> DataFrame:
    """Transformers over both registries, exactly one row per asset, without ``mount``.

    The registries agree on an asset's attributes; where a copy lacks one
    (NULL) or they disagree, each attribute takes its smallest non-NULL value,
    so an asset is never counted twice.
    """
    cols = [c for c in TRANSFORMER_COLUMNS if c != "asset_id"]
    return transformers.groupBy("asset_id").agg(*[F.min(c).alias(c) for c in cols])


def transformer_registry(transformers: DataFrame) -> DataFrame:
    """Both registries merged, with flags telling which registries list each asset."""
    cols = [c for c in TRANSFORMER_COLUMNS if c != "asset_id"]
    return transformers.groupBy("asset_id").agg(
        F.bool_or(F.col("mount") == "pole").alias("in_pole_registry"),
        F.bool_or(F.col("mount") == "station").alias("in_station_registry"),
        *[F.min(c).alias(c) for c in cols],
    ).select(
        "asset_id", F.coalesce("in_pole_registry", F.lit(False)).alias("in_pole_registry"),
        F.coalesce("in_station_registry", F.lit(False)).alias("in_station_registry"),
        "name", "city_id", "crew_id", "rural_flag", "ownership_code", "rating", "voltage_class",
        "run_state", "commissioned_at",
    )


def links(meter_links: DataFrame, kind: str) -> DataFrame:
    """Distinct (asset_id, metering_id) pairs of one asset kind with a metering id."""
    return (
        meter_links.where((F.col("asset_kind") == kind) & F.col("metering_id").isNotNull())
        .select("asset_id", "metering_id")
        .distinct()
    )


def registered_links(meter_links: DataFrame, kind: str, assets: DataFrame) -> DataFrame:
    """Links of ``kind`` whose asset is in the registry ``assets``."""
    return links(meter_links, kind).join(assets.select("asset_id").distinct(), "asset_id", "left_semi")


def feeder_profile(feeders: DataFrame, org_units: DataFrame) -> DataFrame:
    """Registered feeders whose crew is a known unit, with crew name and parent."""
    org = org_dim(org_units).select(
        F.col("unit_id").alias("crew_id"),
        F.col("unit_name").alias("crew_name"),
        F.col("parent_id").alias("crew_parent_id"),
        F.col("parent_name").alias("crew_parent_name"),
    )
    return feeder_registry(feeders).join(org, "crew_id", "inner").select(
        "asset_id", "name", "city_id", "crew_id", "crew_name", "crew_parent_id", "crew_parent_name",
        "rural_flag", "line_type", "rating", "length", "voltage_class", "commissioned_at",
    )


def primary_link(meter_links: DataFrame) -> DataFrame:
    """Per transformer, the link with the smallest metering id.

    Ties go to the smallest ``ct_ratio`` and then ``pt_ratio`` (NULL ratios
    last), then to the smallest remaining link columns, so the choice never
    depends on row order.
    """
    cand = meter_links.where(
        (F.col("asset_kind") == TRANSFORMER) & F.col("metering_id").isNotNull()
    )
    best = cand.groupBy("asset_id").agg(
        F.min(
            F.struct(
                "metering_id",
                F.col("ct_ratio").isNull().alias("ct_null"), "ct_ratio",
                F.col("pt_ratio").isNull().alias("pt_null"), "pt_ratio",
                "unit_id", "feeder_id", "pole_id", "address",
            )
        ).alias("b")
    )
    return best.select(
        "asset_id",
        F.col("b.metering_id").alias("metering_id"),
        F.col("b.unit_id").alias("unit_id"),
        F.col("b.feeder_id").alias("feeder_id"),
        F.col("b.pole_id").alias("pole_id"),
        F.col("b.address").alias("address"),
        F.col("b.ct_ratio").alias("ct_ratio"),
        F.col("b.pt_ratio").alias("pt_ratio"),
    )


def transformer_profile(transformers: DataFrame, meter_links: DataFrame, org_units: DataFrame) -> DataFrame:
    """Every distinct transformer with its primary link and unit labels; unmatched kept."""
    org = org_dim(org_units)
    unit_names = org.select("unit_id", "unit_name")
    crew_names = org.select(F.col("unit_id").alias("crew_id"), F.col("unit_name").alias("crew_name"))
    return (
        transformer_assets(transformers)
        .join(primary_link(meter_links), "asset_id", "left")
        .join(unit_names, "unit_id", "left")
        .join(crew_names, "crew_id", "left")
        .select(
            "asset_id", "name", "city_id", "crew_id", "crew_name", "rural_flag", "ownership_code",
            "rating", "run_state", "metering_id", "unit_id", "unit_name", "feeder_id", "pole_id",
            "address", "ct_ratio", "pt_ratio",
        )
    )


def asset_classes(feeders: DataFrame, transformers: DataFrame) -> DataFrame:
    """Each registered asset classified by every area rule, ownership and capacity band."""
    f = feeder_registry(feeders).select(
        F.lit(FEEDER).alias("asset_kind"), "asset_id", "rural_flag",
        F.lit(None).cast("string").alias("ownership_code"), "rating",
    )
    t = transformer_assets(transformers).select(
        F.lit(TRANSFORMER).alias("asset_kind"), "asset_id", "rural_flag", "ownership_code", "rating",
    )
    both = f.unionByName(t)
    return both.select(
        "asset_kind", "asset_id", "rural_flag",
        classify.area_alarm("rural_flag").alias("area_alarm"),
        classify.area_trip("rural_flag").alias("area_trip"),
        classify.area_rollup("rural_flag").alias("area_rollup"),
        F.when(F.col("asset_kind") == TRANSFORMER, classify.ownership("ownership_code")).alias("ownership"),
        "rating",
        classify.capacity_band("rating").alias("band"),
    )
