"""Attribution of facts to units of the organization tree.

Units have levels '3' province, '4' city, '5' county and '8' crew, and a
parent.  Reports attribute a fact to several units at once (a unit and its
parent, or one unit per level).  Each fact row is expanded with one
``explode`` of its target units, after the facts have been reduced to asset
or ticket level, and then aggregated once for all levels together.  The tree
itself is broadcast: it is bounded and does not grow with the facts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlens.operators.assets import org_dim


def unit_and_parent(df: DataFrame, unit_col: str, org_units: DataFrame, known_only: bool) -> DataFrame:
    """Expand each row to its unit and the unit's parent, as column ``unit_id``.

    Adds ``unit_name`` and ``unit_level`` from the tree.  NULL units are
    dropped.  With ``known_only`` a unit absent from the tree (and so any
    missing parent) gives no row; otherwise an unknown unit still counts under
    itself with NULL labels.
    """
    org = org_dim(org_units)
    parents = org.select(F.col("unit_id").alias("_u"), F.col("parent_id").alias("_parent"))
    base = df.withColumn("_u", F.col(unit_col))
    if "unit_id" in df.columns and unit_col != "unit_id":
        base = base.drop("unit_id")
    with_parent = base.join(parents, "_u", "left")
    exploded = with_parent.withColumn(
        "unit_id", F.explode(F.array_distinct(F.array_compact(F.array(F.col("_u"), F.col("_parent")))))
    ).drop("_u", "_parent")
    drop_cols = [c for c in ("unit_name", "unit_level") if c in exploded.columns]
    exploded = exploded.drop(*drop_cols)
    labels = org.select("unit_id", "unit_name", "unit_level")
    return exploded.join(labels, "unit_id", "inner" if known_only else "left")


def with_unit_info(df: DataFrame, unit_col: str, org_units: DataFrame, prefix: str) -> DataFrame:
    """Left-join the tree's level and parent of ``unit_col`` as ``<prefix>_level`` and ``<prefix>_parent``."""
    org = org_dim(org_units).select(
        F.col("unit_id").alias(f"{prefix}_key"),
        F.col("unit_level").alias(f"{prefix}_level"),
        F.col("parent_id").alias(f"{prefix}_parent"),
    )
    return df.join(org, F.col(unit_col) == F.col(f"{prefix}_key"), "left").drop(f"{prefix}_key")


def province_column(org_units: DataFrame) -> Column:
    """The lowest level-3 unit id as a scalar subquery (NULL when the tree has none).

    Evaluated once per query and inlined, so attaching the province to every
    fact row needs neither a join nor a broadcast.
    """
    return (
        org_units.where(F.col("unit_level") == "3").agg(F.min("unit_id").alias("province_id")).scalar()
    )
