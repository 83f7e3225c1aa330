"""A Merkle tree over the rows of a table, to prove later that a row is unchanged.

Rows are grouped by one column, such as the language. Each group has a tree over its rows in the order of their keys, and a
last tree joins the roots of all groups. Trees are cut into blocks of a dozen levels. Inside a block the nodes lie as
van Emde Boas trees do: the upper half of the levels first, then each subtree below it, and so on inside each of them. So the
path from a row to its root reads few places that are far apart, whatever the size of a cache or page. The roots of all blocks
are the leaves of the next blocks.

A node is the SHA-256 of its children's digests, written as lower-case hexadecimal text. A child without a neighbour is hashed
alone.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Levels of a block above its leaves.
HEIGHT = 12
DIGEST = 32
PROOF = "array<struct<left:string,right:string>>"


@lru_cache(64)
def places(height: int) -> list[np.ndarray]:
    """For each level, from the root down to the leaves, where the nodes of a tree of that height lie."""
    if height == 0:
        return [np.zeros(1, np.int64)]
    top = places((height - 1) // 2)
    below = places(height - len(top))
    size_top, size_below = sum(map(len, top)), sum(map(len, below))
    starts = size_top + size_below * np.arange(2 * len(top[-1]))
    return top + [(starts[:, None] + level).ravel() for level in below]


def row_digest(columns: list[str]) -> Column:
    """The SHA-256 of a row: each value as its length in bytes, a colon and its text; a dash for null."""
    value = lambda c: F.col(c).cast("string")
    parts = [F.coalesce(F.concat(F.octet_length(value(c)).cast("string"), F.lit(":"), value(c)), F.lit("-")) for c in columns]
    return F.sha2(F.concat(*parts), 256)


def group_name(column: str) -> Column:
    """A text for each value that sorts as the values do by their bytes, null first."""
    return F.coalesce(F.concat(F.lit("="), F.col(column).cast("string")), F.lit(""))


def _placed(leaves: DataFrame, *order: str) -> DataFrame:
    """Adds each leaf's `position` in its tree and the tree's `height`. Rows are numbered where they were sorted."""
    order = ["tree", *order, "digest"]
    rows = leaves.repartitionByRange(*order).sortWithinPartitions(*order)
    rows = rows.withColumns({"row": F.monotonically_increasing_id(), "part": F.spark_partition_id()}).checkpoint()
    runs = rows.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count("*").alias("rows"))
    of_tree = Window.partitionBy("tree")
    runs = runs.select(
        "tree", "part", (F.sum("rows").over(of_tree.orderBy("part")) - F.col("rows") - F.col("first")).alias("shift"),
        F.length(F.bin(F.sum("rows").over(of_tree) - 1)).alias("bits"), (F.sum("rows").over(of_tree) > 1).alias("several"),
    )
    height = F.when(F.col("several"), F.col("bits")).otherwise(0).cast("int").alias("height")
    return rows.join(runs, ["tree", "part"]).select(
        *leaves.columns, (F.col("row") + F.col("shift")).alias("position"), height
    )


def _parents(digests: list[bytes]) -> list[bytes]:
    texts = [d.hex().encode() for d in digests] + [b""]
    return [hashlib.sha256(texts[i] + texts[min(i + 1, len(digests))]).digest() for i in range(0, len(digests), 2)]


def _build(rows: pa.Table, block_height: int) -> pa.Table:
    """The nodes of one block, from its leaves."""
    rows = rows.sort_by("position")
    left = rows["height"][0].as_py()
    height = min(block_height, left)
    levels, digests = places(height), [bytes.fromhex(d) for d in rows["digest"].to_pylist()]
    nodes = np.zeros((2 ** (height + 1) - 1, DIGEST), np.uint8)
    for level in reversed(levels):
        nodes[level[: len(digests)]] = np.frombuffer(b"".join(digests), np.uint8).reshape(-1, DIGEST)
        if len(level) > 1:
            digests = _parents(digests)
    return pa.table(
        {
            "tree": rows["tree"][:1], "block": pa.array([rows["position"][0].as_py() >> block_height]),
            "leaves": pa.array([len(rows)], pa.int32()), "levels": pa.array([height], pa.int32()),
            "height": pa.array([left - height], pa.int32()), "nodes": pa.array([nodes.tobytes()]), "digest": pa.array([digests[0].hex()]),
        }
    )


BLOCKS = "tree string, block bigint, leaves int, levels int, height int, nodes binary, digest string"


def _write_forest(leaves: DataFrame, path: str, block_height: int) -> tuple[int, DataFrame]:
    """Writes the blocks of all trees, level by level. Gives the number of levels and the root of each tree."""
    spark, roots = leaves.sparkSession, None
    nodes = leaves.select("tree", "position", "height", "digest")
    for level in range(64):
        groups = nodes.groupBy("tree", F.shiftright("position", block_height))
        groups.applyInArrow(lambda rows: _build(rows, block_height), BLOCKS).write.parquet(f"{path}/{level}")
        blocks = spark.read.schema(BLOCKS).parquet(f"{path}/{level}")
        done = blocks.where("height = 0").select("tree", "digest")
        roots = done if roots is None else roots.unionAll(done)
        nodes = blocks.where("height > 0").select("tree", F.col("block").alias("position"), "height", "digest")
        if nodes.isEmpty():
            return level + 1, roots
    raise ValueError("a tree has more than 2**63 leaves")


def write_manifest(
    docs: DataFrame, path: str, columns: list[str], key: str = "doc_id", group: str = "lang", block_height: int = HEIGHT
) -> str | None:
    """Writes the tree over all rows of a table to a folder that does not exist yet, and gives its root.

    `columns` are those that the digest of a row covers, in this order. Keys ascend, null first; rows with equal keys follow
    each other by their digests. Repeated rows are leaves of their own. A table without rows has no root.
    """
    spark = docs.sparkSession
    leaves = docs.select(group_name(group).alias("tree"), F.col(key).alias("key"), row_digest(columns).alias("digest"))
    _placed(leaves, "key").write.parquet(f"{path}/leaves")
    levels, roots = _write_forest(spark.read.parquet(f"{path}/leaves"), f"{path}/rows", block_height)
    groups = roots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest")
    _placed(groups, "name").write.parquet(f"{path}/groups")
    group_levels, top = _write_forest(spark.read.parquet(f"{path}/groups"), f"{path}/top", block_height)
    root = next((r["digest"] for r in top.collect()), None)
    about = spark.createDataFrame([(root, levels, group_levels, block_height)], "root string, levels int, group_levels int, block_height int")
    about.write.parquet(f"{path}/root")
    return root


def _siblings(block: dict, positions: np.ndarray, block_height: int) -> pa.ListArray:
    """The proof of each leaf: on every level its neighbour's digest to the left or right, then the proof of the block's root."""
    levels = places(block["levels"])
    nodes = np.frombuffer(block["nodes"], np.uint8).reshape(-1, DIGEST)
    above = block["above"] or []
    size = len(levels) - 1 + len(above)
    text, sides = np.zeros((len(positions), size, 2 * DIGEST), np.uint8), np.zeros((2, len(positions), size), bool)
    at, count = positions & (2**block_height - 1), block["leaves"]
    for i, level in enumerate(reversed(levels[1:])):
        other = at ^ 1
        found = nodes[level[np.minimum(other, count - 1)]]
        text[:, i] = np.frombuffer(found.tobytes().hex().encode(), np.uint8).reshape(-1, 2 * DIGEST)
        sides[0, :, i], sides[1, :, i] = at & 1 == 1, (at & 1 == 0) & (other < count)
        at, count = at >> 1, (count + 1) >> 1
    for i, step in enumerate(above, len(levels) - 1):
        for side, name in enumerate(("left", "right")):
            if step[name]:
                text[:, i], sides[side, :, i] = np.frombuffer(step[name].encode(), np.uint8), True
    strings = []
    for side in sides:
        ends = np.concatenate([[0], np.cumsum(side.ravel() * 2 * DIGEST)]).astype(np.int32)
        strings.append(pa.Array.from_buffers(pa.string(), side.size, [None, pa.py_buffer(ends), pa.py_buffer(text[side].tobytes())]))
    steps = pa.StructArray.from_arrays(strings, ["left", "right"])
    return pa.ListArray.from_arrays(pa.array(np.arange(len(positions) + 1, dtype=np.int32) * size), steps)


def _look_up(wanted: DataFrame, blocks: DataFrame, block_height: int) -> DataFrame:
    """Adds `proof` and `subroot` to rows with a tree and a position in it. Rows without a position get neither."""

    def find(rows: pa.Table, found: pa.Table) -> pa.Table:
        rows = rows.drop_columns("block")
        if not len(found) or not len(rows):
            nothing = pa.nulls(len(rows))
            return rows.append_column("proof", nothing.cast(kind)).append_column("subroot", nothing.cast(pa.string()))
        block = found.to_pylist()[0]
        proofs = _siblings(block, np.asarray(rows["position"]), block_height)
        return rows.append_column("proof", proofs).append_column("subroot", pa.array([block["subroot"]] * len(rows)))

    kind = pa.list_(pa.struct({"left": pa.string(), "right": pa.string()}))
    # rows without a position are dealt in groups of a block's size
    spread = -1 - F.shiftright(F.monotonically_increasing_id(), block_height)
    dealt = wanted.withColumn("block", F.coalesce(F.shiftright("position", block_height), spread))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in wanted.schema) + f", proof {PROOF}, subroot string"
    return dealt.groupBy("tree", "block").cogroup(blocks.groupBy("tree", "block")).applyInArrow(find, schema)


def _lowest_blocks(spark: SparkSession, path: str, levels: int, roots: DataFrame, block_height: int) -> DataFrame:
    """The blocks that hold the leaves, each with the proof of its root (`above`), from the top down."""
    blocks = None
    for level in reversed(range(levels)):
        stored = spark.read.schema(BLOCKS).parquet(f"{path}/{level}")
        highest = stored.where("height = 0").join(roots, "tree")
        if blocks is not None:
            inner = stored.where("height > 0")
            found = _look_up(inner.select("tree", F.col("block").alias("position")), blocks, block_height)
            found = found.select("tree", F.col("position").alias("block"), F.col("proof").alias("above"), "subroot")
            highest = highest.unionByName(inner.join(found, ["tree", "block"]))
        blocks = highest.select("tree", "block", "leaves", "levels", "nodes", "above", "subroot")
    return blocks


def folded(leaf: str, proof: str = "proof") -> Column:
    """The root that a leaf's digest and a proof lead to."""
    return F.aggregate(proof, F.col(leaf), lambda digest, step: F.sha2(F.concat(step["left"], digest, step["right"]), 256))


def check_rows(docs: DataFrame, path: str, columns: list[str], key: str = "doc_id", group: str = "lang") -> DataFrame:
    """Compares rows with a written manifest: key, leaf, subroot, root, proof, folded_root, verified.

    `leaf`, `subroot`, `root` and `proof` come from the manifest. `folded_root` is the root that the row as it is now leads to
    with that proof, and `verified` tells whether it is the manifest's. Rows are found by group and key; of rows with equal
    ones the first, by digest, is compared with the first, and so on. A row that the manifest lacks has nulls and is not
    verified.
    """
    spark = docs.sparkSession
    about = spark.read.parquet(f"{path}/root").first()
    nth = F.row_number().over(Window.partitionBy("tree", "key").orderBy("digest")).alias("nth")
    stored = spark.read.parquet(f"{path}/leaves").select("tree", "key", F.col("digest").alias("leaf"), "position", nth)
    given = docs.select(group_name(group).alias("tree"), F.col(key).alias("key"), row_digest(columns).alias("digest"))
    given = given.select("tree", "key", "digest", nth).alias("g")
    same = [F.col(f"g.{c}").eqNullSafe(F.col(f"s.{c}")) for c in ("tree", "key", "nth")]
    wanted = given.join(stored.alias("s"), same, "left").select("g.tree", "g.key", "g.digest", "s.leaf", "s.position")

    top = spark.createDataFrame([("", [], about["root"])], f"tree string, above {PROOF}, subroot string")
    groups = spark.read.parquet(f"{path}/groups").select("tree", "position", "name", "digest")
    size = about["block_height"]
    groups = _look_up(groups, _lowest_blocks(spark, f"{path}/top", about["group_levels"], top, size), size)
    groups = groups.select(F.col("name").alias("tree"), F.col("proof").alias("above"), F.col("digest").alias("subroot"))
    found = _look_up(wanted, _lowest_blocks(spark, f"{path}/rows", about["levels"], groups, size), size)
    return found.select(
        F.col("key").alias(key), "leaf", "subroot", F.when(F.col("leaf").isNotNull(), F.lit(about["root"])).alias("root"), "proof",
        folded("digest").alias("folded_root"),
    ).withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)))


def manifest_summary(docs: DataFrame, path: str, columns: list[str], key: str = "doc_id", group: str = "lang") -> DataFrame:
    """As `check_rows`, with the digest of each proof in its place."""
    siblings = F.array_join(F.transform("proof", lambda step: F.concat(step["left"], step["right"])), "")
    return check_rows(docs, path, columns, key, group).withColumn("proof", F.sha2(siblings, 256)).withColumnRenamed("proof", "proof_sha256")
