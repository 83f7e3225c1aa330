"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.sources.store import work_root


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every linked node: node, component (its smallest node).

    `links` has two columns of one type, a and b; direction, repeats and links to oneself do not matter, links with a
    null end are ignored. Alternating star contraction: every node's neighbours are tied to the smallest node
    near it until nothing changes, in a number of passes that grows with the logarithm of the size. Each pass is
    written to the session's checkpoint folder.
    """
    work_root(links.sparkSession)
    ends = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    edges = links.where(F.col("a") != F.col("b")).select(*ends).distinct().checkpoint()
    before = None
    while True:
        # larger neighbours of a node go to the smallest node near it
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where(F.col("b") > F.col("a")).join(lowest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.where("a != b").distinct()
        # smaller neighbours of a node, and the node, go to the smallest of them
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(lowest, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
        edges = small.where("a != b").distinct().checkpoint()
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(roots)
