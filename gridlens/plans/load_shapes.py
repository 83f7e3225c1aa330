"""Transformers grouped by the course of their load over the day, whatever their size.

A typical day is the mean load of each hour, divided by the mean of all 24. Only these 24 numbers per transformer
are clustered, never readings.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlens.operators import assets as A
from gridlens.plans.telemetry_reports import power_readings
from gridlens.sources.store import work_root

HOURS = range(24)


def typical_days(transformer_readings: DataFrame, meter_links: DataFrame, transformers: DataFrame) -> DataFrame:
    """Per registered transformer the array ``shape``: its mean load in each hour of the day over the mean of the 24.

    Transformers without readings in some hour, or without a positive mean, have none.
    """
    readings = power_readings(transformer_readings, "metering_id", F.col("p") * F.col("multiplier"))
    by_meter = readings.groupBy("metering_id", F.hour("ts").alias("hour")).agg(F.sum("power").alias("total"), F.count("*").alias("n"))
    links = A.registered_links(meter_links, A.TRANSFORMER, A.transformer_assets(transformers))
    hours = by_meter.join(links, "metering_id").groupBy("asset_id", "hour").agg((F.sum("total") / F.sum("n")).alias("load"))
    days = hours.groupBy("asset_id").agg(
        F.sort_array(F.collect_list(F.struct("hour", "load")))["load"].alias("loads"), F.avg("load").alias("mean")
    ).where((F.size("loads") == len(HOURS)) & (F.col("mean") > 0))
    # rounded, so that the same course at another size is the same shape
    return days.select("asset_id", F.transform("loads", lambda x: F.round(x / F.col("mean"), 12)).alias("shape"))


def load_shape_groups(
    transformer_readings: DataFrame, meter_links: DataFrame, transformers: DataFrame, groups: int = 8, starts: int = 6,
) -> DataFrame:
    """Each transformer with a typical day, its group (1 is the largest), and its distance from the group's mean day.

    ``groups`` is lowered to the number of different typical days. K-means runs from ``starts`` random beginnings, of
    which the closest grouping is kept.
    """
    work_root(transformer_readings.sparkSession)
    # read again by every pass of k-means
    days = typical_days(transformer_readings, meter_links, transformers).checkpoint()
    if days.select("shape").distinct().limit(groups + 1).count() <= groups:
        members = days.withColumn("cluster", F.xxhash64("shape"))
    else:
        points = days.withColumn("point", array_to_vector("shape"))
        means = KMeans(k=groups, featuresCol="point", predictionCol="cluster", maxIter=200, tol=1e-6)
        models = [means.setSeed(seed).fit(points) for seed in range(starts)]
        # a beginning may hold fewer groups than asked for
        best = min(models, key=lambda m: (-len(m.clusterCenters()), m.summary.trainingCost))
        members = best.transform(points).drop("point")
    centres = members.groupBy("cluster").agg(
        F.count("*").alias("members"), F.array(*[F.avg(F.col("shape")[h]) for h in HOURS]).alias("centre")
    )
    # one row per group
    ranked = centres.withColumn("group", F.row_number().over(Window.orderBy(F.desc("members"), "cluster")))
    squares = [F.pow(F.col("shape")[h] - F.col("centre")[h], F.lit(2)) for h in HOURS]
    return members.join(ranked, "cluster").select(
        "asset_id", "group", "members", (F.array_position("centre", F.array_max("centre")) - 1).cast("int").alias("peak_hour"),
        F.sqrt(reduce(lambda a, b: a + b, squares)).alias("distance"),
    )
