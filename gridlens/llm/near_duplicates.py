"""Near-duplicate texts by consistent weighted samples of their word shingles.

Shingles of five words weigh by their number in a text and by how rare they are in the corpus. Two texts agree in
a consistent weighted sample as often as their weighted Jaccard similarity says. Bands of samples gather candidates,
which are then compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.llm.components import connected_components
from gridlens.llm.words import map_texts, pieces, split_words
from gridlens.sources.store import work_root

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Two texts of the least similarity share a band with probability 0.998.
BANDS, BAND_SAMPLES = 12, 4

#: Bytes of text handled at once: arrays of this size stay in the processor's cache.
PIECE_BYTES = 1 << 20

#: Slots of the table of document counts; rare shingles share slots, which their mean load corrects.
SLOT_BITS = 18
#: Shingles in fewer than this share of all texts have full weight; one in all texts has RARITY less.
RARE_SHARE, RARITY = 0.001, 0.2
#: Bits of a shingle's number.
BITS = 44
#: Buckets of so many members are compared in full at once.
SMALL_BUCKET = 4
#: Bounds of sums of weights are lower by this factor, so that rounding loses no pair.
ROUNDING = 1 - 1e-9


_ODD = np.random.Generator(np.random.PCG64(7)).integers(1, 2**63, 256, np.uint64) | np.uint64(1)


def _mix(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit numbers evenly."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _word_numbers(words: pa.Array) -> np.ndarray:
    """A 64-bit number for each word, the same everywhere."""
    bounds = np.frombuffer(words.buffers()[1], np.int64)[words.offset : words.offset + len(words) + 1]
    data = np.frombuffer(words.buffers()[2], np.uint8)[bounds[0] : bounds[-1]].astype(np.uint64) if len(words) else np.empty(0)
    sizes = np.diff(bounds)
    powers = np.multiply.accumulate(np.full(int(sizes.max(initial=0)) + 1, _ODD[0]))
    place = np.arange(len(data)) - np.repeat(bounds[:-1] - bounds[0], sizes)
    return _mix(np.add.reduceat((data + np.uint64(1)) * powers[place], bounds[:-1] - bounds[0])) if len(data) else np.empty(0, np.uint64)


class Shingles(NamedTuple):
    rows: np.ndarray  #: text number of each distinct shingle, ascending
    numbers: np.ndarray  #: the shingle
    counts: np.ndarray  #: how often it occurs in the text
    text_keys: np.ndarray  #: for each text a number for its words in order, 0 without words


def shingles(texts: pa.Array) -> Shingles:
    """The distinct shingles of each text. A text of fewer words has one shingle of them all."""
    words = split_words(texts)
    numbers = _word_numbers(words.distinct)[words.codes]
    starts = words.ends - words.counts
    row = np.repeat(np.arange(len(texts)), words.counts)
    place = np.arange(len(numbers))
    first = np.flatnonzero((place + SHINGLE_WORDS <= words.ends[row]) | (place == starts[row]))
    last = words.ends[row[first]]
    total = np.zeros(len(first), np.uint64)
    for i in range(SHINGLE_WORDS):
        inside = first + i < last
        total += np.where(inside, numbers[np.minimum(first + i, max(len(numbers) - 1, 0))] * _ODD[1 + i], np.uint64(0))
    keys = (row[first].astype(np.uint64) << np.uint64(BITS)) | (_mix(total) >> np.uint64(64 - BITS))
    keys, counts = np.unique(keys, return_counts=True)

    text_keys = np.zeros(len(texts), np.uint64)
    full = words.counts > 0
    if full.any():
        order = _mix(numbers + (place - starts[row]).astype(np.uint64) * _ODD[8])
        text_keys[full] = _mix(np.add.reduceat(order, starts[full]) + words.counts[full].astype(np.uint64)) | np.uint64(1)
    return Shingles((keys >> np.uint64(BITS)).astype(np.int64), keys & np.uint64((1 << BITS) - 1), counts, text_keys)


class Rarity(NamedTuple):
    """How many texts have the shingles of each slot, and the number of texts."""

    slots: np.ndarray
    texts: int

    def weights(self, found: Shingles) -> np.ndarray:
        return (1 + np.log(found.counts)) * self._factors[found.numbers >> np.uint64(BITS - SLOT_BITS)]

    @property
    def _factors(self) -> np.ndarray:
        share = np.maximum(self.slots - self.slots.mean(), 0) / max(self.texts, 1)
        return 1 - RARITY * (1 - np.log(np.clip(share, RARE_SHARE, 1)) / np.log(RARE_SHARE))


def shingle_rarity(docs: DataFrame, text_col: str) -> Rarity:
    """Counts texts by the slots of their shingles, over all texts."""
    fields, blocks = "block int, salt int, counts binary, texts bigint", 16

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, texts = np.zeros(1 << SLOT_BITS, np.int64), 0
        for batch in batches:
            for piece in pieces(batch, text_col, PIECE_BYTES):
                found = shingles(piece.column(text_col))
                total += np.bincount(found.numbers >> np.uint64(BITS - SLOT_BITS), minlength=1 << SLOT_BITS)
                texts += len(piece)
        salt = int(total[:64].sum() % 64)
        parts = [p.tobytes() for p in np.split(total, blocks)]
        yield pa.RecordBatch.from_pydict(
            {"block": pa.array(range(blocks), pa.int32()), "salt": pa.array([salt] * blocks, pa.int32()), "counts": parts, "texts": [texts] * blocks}
        )

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, texts, block = 0, 0, 0
        for b in batches:
            total = total + sum(np.frombuffer(x.as_py(), np.int64) for x in b.column("counts"))
            texts += sum(b.column("texts").to_pylist())
            block = b.column("block")[0].as_py()
        yield pa.RecordBatch.from_pydict(
            {"block": pa.array([block], pa.int32()), "salt": pa.array([0], pa.int32()), "counts": [total.tobytes()], "texts": [texts]}
        )

    counted = docs.select(text_col).mapInArrow(count, fields)
    rows = counted.groupBy("block", "salt").applyInArrow(add, fields).groupBy("block").applyInArrow(add, fields).collect()
    rows = sorted(rows, key=lambda r: r["block"])
    slots = np.concatenate([np.frombuffer(r["counts"], np.int64) for r in rows] or [np.zeros(1 << SLOT_BITS, np.int64)])
    return Rarity(slots, rows[0]["texts"] if rows else 0)


def _gamma_table(size: int = 1 << 16) -> np.ndarray:
    """Quantiles of the gamma distribution of shape two."""
    wanted, low, high = (np.arange(size) + 0.5) / size, np.zeros(size), np.full(size, 40.0)
    for _ in range(60):
        middle = (low + high) / 2
        below = 1 - (1 + middle) * np.exp(-middle) < wanted
        low, high = np.where(below, middle, low), np.where(below, high, middle)
    return low


class Sampler:
    """Improved consistent weighted sampling: each sample is a shingle and a level of its weight."""

    def __init__(self, rarity: Rarity):
        self.rarity = rarity
        gamma = _gamma_table()
        self.r, self.log_c = gamma.astype(np.float32), np.log(gamma).astype(np.float32)

    def bands(self, found: Shingles) -> np.ndarray:
        """For each text with words (those with a key) the numbers of its bands."""
        begins = np.flatnonzero(np.diff(found.rows, prepend=-1))
        log_w = np.log(self.rarity.weights(found)).astype(np.float32)
        mask, out = np.uint64(0xFFFF), np.zeros((len(begins), BANDS), np.uint64)
        for k in range(BANDS * BAND_SAMPLES):
            draw = (found.numbers + _ODD[20 + k]) * _ODD[100 + k]
            draw = (draw ^ (draw >> np.uint64(29))) * _ODD[9]
            r = self.r[(draw >> np.uint64(48))]
            beta = ((draw >> np.uint64(16)) & mask).astype(np.float32) * np.float32(2**-16)
            level = np.floor(log_w / r + beta)
            log_a = self.log_c[(draw >> np.uint64(32)) & mask] - r * (level - beta + np.float32(1))
            # positive floats order as their bits do: the lowest value takes its sample's number along
            rank = (log_a + np.float32(64)).view(np.uint32).astype(np.uint64) << np.uint64(32)
            sample = (draw * _ODD[10] >> np.uint64(32)) + level.astype(np.int64).astype(np.uint64) & np.uint64(0xFFFFFFFF)
            lowest = np.minimum.reduceat(rank | sample, begins) & np.uint64(0xFFFFFFFF) if len(begins) else np.empty(0, np.uint64)
            out[:, k // BAND_SAMPLES] += lowest * _ODD[200 + k % BAND_SAMPLES]
        return _mix(out + _ODD[210 : 210 + BANDS])


def _sketches(docs: DataFrame, key: str, text_col: str, rarity) -> DataFrame:
    """For each text with words a key of its words, and its bands."""

    def work():
        sampler = Sampler(rarity.value)

        def apply(batch: pa.RecordBatch) -> pa.RecordBatch:
            found = shingles(batch.column(text_col))
            full = np.flatnonzero(found.text_keys)
            bands = sampler.bands(found).view(np.int64)
            return pa.RecordBatch.from_pydict(
                {
                    "id": batch.column(key).take(pa.array(full)),
                    "text_key": pa.array(found.text_keys[full].view(np.int64)),
                    "bands": pa.ListArray.from_arrays(pa.array(np.arange(len(full) + 1, dtype=np.int32) * bands.shape[1]), pa.array(bands.reshape(-1))),
                }
            )

        return apply

    return map_texts(docs, text_col, work, f"id {docs.schema[key].dataType.simpleString()}, text_key bigint, bands array<bigint>", PIECE_BYTES)


def similarities(left: pa.Array, right: pa.Array, rarity: Rarity) -> np.ndarray:
    """The weighted Jaccard similarity of each pair of texts."""
    sides = [shingles(x) for x in (left, right)]
    keys = np.concatenate([(s.rows.astype(np.uint64) << np.uint64(BITS)) | s.numbers for s in sides])
    weights = np.concatenate([rarity.weights(s) for s in sides])
    order = np.argsort(keys, kind="stable")
    keys, weights = keys[order], weights[order]
    twice = np.flatnonzero(keys[1:] == keys[:-1])
    rows = (keys >> np.uint64(BITS)).astype(np.int64)
    both = np.bincount(rows[twice], np.minimum(weights[twice], weights[twice + 1]), len(left))
    return both / np.maximum(np.bincount(rows, weights, len(left)) - both, 1e-9)


def _similar(pairs: DataFrame, texts: DataFrame, rarity, least: float) -> DataFrame:
    """The pairs (a, b) whose texts are similar enough."""
    left = texts.select(F.col("id").alias("a"), F.col("text").alias("left"))
    right = texts.select(F.col("id").alias("b"), F.col("text").alias("right"))

    def work():
        def apply(batch: pa.RecordBatch) -> pa.RecordBatch:
            keep = similarities(batch.column("left"), batch.column("right"), rarity.value) >= least
            return batch.select(["a", "b"]).filter(pa.array(keep))

        return apply

    return map_texts(pairs.join(left, "a").join(right, "b").select("a", "b", "left", "right"), "left", work, pairs.schema, PIECE_BYTES)


def _rare_shingles(texts: DataFrame, rarity, least: float) -> DataFrame:
    """The rarest shingles of each text: id, bucket (the shingle), rest (the weight from it on), total (that of the text).

    In the order of their rarity, shingles are given as long as those from there on could still make up the least similarity.
    So two texts that reach it have the first shingle that they share among these.
    """

    def work():
        def apply(batch: pa.RecordBatch) -> pa.RecordBatch:
            found = shingles(batch.column("text"))
            order = np.lexsort((found.numbers, rarity.value.slots[found.numbers >> np.uint64(BITS - SLOT_BITS)], found.rows))
            rows, weights = found.rows[order], rarity.value.weights(found)[order]
            total = np.bincount(rows, weights, len(batch))[rows]
            before = np.cumsum(weights) - weights
            rest = total - before + before[np.searchsorted(rows, rows)]
            keep = np.flatnonzero(rest >= least * total * ROUNDING)
            return pa.RecordBatch.from_pydict(
                {
                    "id": batch.column("id").take(pa.array(rows[keep])),
                    "bucket": pa.array(found.numbers[order][keep].view(np.int64)),
                    "rest": pa.array(rest[keep]),
                    "total": pa.array(total[keep]),
                }
            )

        return apply

    return map_texts(texts, "text", work, f"id {texts.schema['id'].dataType.simpleString()}, bucket bigint, rest double, total double", PIECE_BYTES)


def _meet(entries: DataFrame, groups: DataFrame, texts: DataFrame, rarity, least: float, everyone: bool = False) -> tuple[DataFrame, DataFrame]:
    """Compares members of buckets that are not connected yet. Returns the entries that have not met all others, and the groups.

    All members of a small bucket are compared with each other, and with `everyone` those of all buckets. In a larger one a
    single member leads and is compared with the others: the one that shares its buckets with most texts, as an original does
    among its edited copies.
    """
    sizes = entries.groupBy("bucket").agg(F.count("*").alias("size"))
    slot = F.when(F.lit(everyone) | (F.col("size") <= SMALL_BUCKET), F.col("id"))
    entries = entries.join(sizes, "bucket").withColumn("slot", slot).drop("size")
    lead = entries.groupBy("bucket", "slot").agg(F.max(F.struct("votes", F.xxhash64("id"), "id", "component", "rest", "total")).alias("top"))
    lead = lead.select("bucket", F.col("slot").isNotNull().alias("all_lead"), *[F.col(f"top.{c}").alias(f"lead_{c}") for c in ("id", "component", "rest", "total")])
    near = entries.join(lead, "bucket").where("component != lead_component and (not all_lead or id > lead_id)")
    # if this is the first shingle that both share, they share no more than what follows it
    near = near.where(F.least("rest", "lead_rest") >= (F.col("total") + F.col("lead_total")) * (least / (1 + least) * ROUNDING))
    similar = _similar(near.select(F.col("lead_id").alias("a"), F.col("id").alias("b")).distinct(), texts, rarity, least).checkpoint()
    if not similar.isEmpty():
        groups = connected_components(groups.toDF("a", "b").unionAll(similar))
    left = entries.where("slot is null").drop("slot", "component")
    left = left.join(lead.where("not all_lead").select("bucket", F.col("lead_id").alias("id")), ["bucket", "id"], "left_anti")
    return _apart(left, groups), groups


def _apart(entries: DataFrame, groups: DataFrame) -> DataFrame:
    """The entries of buckets whose members are not all connected, with their components."""
    # texts without links are not among the groups
    entries = entries.join(groups.withColumnRenamed("node", "id"), "id", "left").withColumn("component", F.coalesce("component", "id"))
    apart = entries.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
    return entries.join(apart.select("bucket"), "bucket", "left_semi").checkpoint()


def _open_pairs(entries: DataFrame) -> float:
    """How many pairs within the buckets are not connected."""
    parts = entries.groupBy("bucket", "component").agg(F.count("*").cast("double").alias("n"))
    pairs = parts.groupBy("bucket").agg(((F.sum("n") * F.sum("n") - F.sum(F.col("n") * F.col("n"))) / 2).alias("pairs"))
    return pairs.agg(F.sum("pairs")).first()[0] or 0.0


def _links(entries: DataFrame, texts: DataFrame, rarity, least: float) -> DataFrame:
    """Links (node, component) that connect the texts which similar pairs within the buckets connect.

    The members of large buckets that their leader leaves apart are dealt again by their rarest shingles, which bring together
    all that are similar enough. There leaders are compared first, as long as that connects most of the others, and then all
    pairs that are still apart. So no similar pair is missed, and copies of one text do not meet each other in all pairs.
    """
    votes = entries.join(entries.groupBy("bucket").agg(F.count("*").alias("size")), "bucket").groupBy("id").agg(F.sum("size").alias("votes"))
    groups = texts.select(F.col("id").alias("node"), F.col("id").alias("component"))
    entries = entries.join(votes, "id").withColumns({"rest": F.lit(0.0), "total": F.lit(0.0)})
    left, groups = _meet(_apart(entries, groups), groups, texts, rarity, least)
    if left.isEmpty():
        return groups
    members = left.select("id", "votes").distinct()
    entries = _rare_shingles(texts.join(members, "id", "left_semi"), rarity, least).join(members, "id")
    left, before = _apart(entries, groups), float("inf")
    while pairs := _open_pairs(left):
        left, groups = _meet(left, groups, texts, rarity, least, everyone=pairs > before / 2)
        before = pairs
    return groups


def group_near_duplicates(docs: DataFrame, key: str = "doc_id", text_col: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """The class of every document with near-duplicates or not: key, class_id (the smallest key of the class).

    Texts with the same words in the same order, and texts whose weighted Jaccard similarity reaches
    `similarity`, are in one class, and so are all that such links connect. Texts without words (null, empty or signs
    only) are classes of their own. Rows with a null key are left out; rows with the same key are one document,
    of which the class is given once. Other columns do not matter.
    """
    spark = docs.sparkSession
    work_root(spark)
    docs = docs.select(key, text_col).where(F.col(key).isNotNull())
    rarity = spark.sparkContext.broadcast(shingle_rarity(docs, text_col))
    sketches = _sketches(docs, key, text_col, rarity).checkpoint()
    first = sketches.groupBy("text_key").agg(F.min("id").alias("first"))
    copies = sketches.select("id", "text_key").join(first, "text_key").where("id != first").select(F.col("id").alias("a"), F.col("first").alias("b"))
    entries = (
        sketches.groupBy("text_key").agg(F.min(F.struct("id", "bands")).alias("s")).select("s.id", F.explode("s.bands").alias("bucket"))
    )
    crowded = entries.groupBy("bucket").count().where("count > 1")
    entries = entries.join(crowded, "bucket", "left_semi").select("bucket", "id").checkpoint()
    needed = entries.select("id").distinct()
    texts = docs.select(F.col(key).alias("id"), F.col(text_col).alias("text")).join(needed, "id", "left_semi")
    texts = texts.groupBy("id").agg(F.max("text").alias("text")).checkpoint()
    links = _links(entries, texts, rarity, similarity).toDF("a", "b").unionAll(copies)
    classes = connected_components(links)
    ids = docs.select(key).distinct()
    return ids.join(classes.withColumnRenamed("node", key), key, "left").select(
        key, F.coalesce("component", key).alias("class_id")
    )


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of each class: that with its smallest key. Rows with a null key stay.

    Of rows with the same key the one with the greatest text stays, then the one with the greatest other columns, in order.
    """
    classes = group_near_duplicates(docs, key, text_col).where(F.col(key) != F.col("class_id")).select(key)
    repeated = docs.where(F.col(key).isNotNull()).groupBy(key).agg(F.count("*").alias("rows")).where("rows > 1").select(key)
    others = [c for c in docs.columns if c not in (key, text_col)]
    # only repeated rows are dealt by key as a whole
    chosen = docs.join(repeated, key, "left_semi").join(classes, key, "left_anti")
    chosen = chosen.groupBy(key).agg(F.max(F.struct(text_col, *others)).alias("_row")).select(key, "_row.*")
    return docs.join(classes.unionAll(repeated), key, "left_anti").select(docs.columns).unionAll(chosen.select(docs.columns))
