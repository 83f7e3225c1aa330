"""Token ids in files, with Elias-Fano coded document boundaries.

A token file holds blocks. A block is the concatenated ids of consecutive documents and the places where
the documents begin, coded in about two bits a document plus the logarithm of the mean length; its keys are coded in the
same way. Blocks are rows of Parquet files, so that they can be written to and read from any storage that Spark reaches.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gridlens.llm.encoders import encoder
from gridlens.llm.words import pieces
from gridlens.sources.store import work_root

TOKENIZER = "word_bpe_49k.json"
#: Ids after which a block is complete.
BLOCK_IDS = 1 << 20

_SEQUENCE = "struct<low:binary,high:binary,low_bits:int>"
#: Keys count from the first one that is not null; null keys come before it.
BLOCKS = (
    f"part int, block int, n_documents bigint, n_ids bigint, ids binary, width int, bounds {_SEQUENCE}, "
    f"n_null bigint, first_key bigint, keys {_SEQUENCE}"
)


_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1)
#: For each byte its number of set bits, and the place of its first, second, ... set bit.
SET_BITS = _BITS.sum(1).astype(np.int64)
PLACES = np.argsort(1 - _BITS, axis=1, kind="stable").astype(np.int64)


class EliasFano:
    """A non-decreasing sequence of non-negative integers in near-minimal space, with access to any of them."""

    def __init__(self, low: bytes, high: bytes, low_bits: int):
        self.low, self.high, self.low_bits = np.frombuffer(low, np.uint8), np.frombuffer(high, np.uint8), low_bits
        # set bits before each byte: the directory that selection searches
        self.before = np.concatenate([[0], np.cumsum(SET_BITS[self.high])])

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, np.uint64)
        size, top = len(values), int(values[-1]) if len(values) else 0
        low_bits = max(0, (top // max(size, 1)).bit_length() - 1)
        low = (values[:, None] >> np.arange(low_bits, dtype=np.uint64)) & np.uint64(1)
        high = np.zeros(size + (top >> low_bits) + 1, np.uint8)
        high[(values >> np.uint64(low_bits)).astype(np.int64) + np.arange(size)] = 1
        return cls(np.packbits(low.astype(np.uint8)).tobytes(), np.packbits(high).tobytes(), low_bits)

    def select(self, i) -> np.ndarray:
        """Element i, or the elements at many places, reading only the bits that hold them."""
        i = np.asarray(i, np.int64)
        byte = np.searchsorted(self.before, i, "right") - 1
        one = byte * 8 + PLACES[self.high[byte], i - self.before[byte]]
        out = (one - i).astype(np.uint64) << np.uint64(self.low_bits)
        for bit in range(self.low_bits):
            at = i * self.low_bits + bit
            out |= (self.low[at >> 3] >> (7 - (at & 7)) & 1).astype(np.uint64) << np.uint64(bit)
        return out


def write_token_files(
    docs: DataFrame, path: str, key: str = "doc_id", text_col: str = "text", tokenizer: str | None = None, end_id: int = 1
) -> None:
    """Writes the token ids of every text, each followed by `end_id`, in ascending order of an integer key.

    `tokenizer` is the path of a vocabulary of whole words that every executor can read; it defaults to
    word_bpe_49k.json in the folder TOKENIZER_DIR. Null and empty texts have the end id alone; null keys come
    first, rows with equal keys follow each other by their texts. Other columns are not read. `path` must not exist yet.
    """
    vocabulary = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)

    schema = to_arrow_schema(StructType.fromDDL(BLOCKS))

    def coded(values: np.ndarray) -> dict:
        sequence = EliasFano.encode(values)
        return {"low": sequence.low.tobytes(), "high": sequence.high.tobytes(), "low_bits": sequence.low_bits}

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, part, number = encoder(vocabulary), TaskContext.get().partitionId(), 0
        held: list[np.ndarray] = []
        keys: list[pa.Array] = []

        def block() -> pa.RecordBatch:
            ids, known = np.concatenate(held), np.asarray(pa.concat_arrays(keys).drop_null()).astype(np.int64)
            first = int(known[0]) if len(known) else 0
            row = {
                "part": part, "block": number, "n_documents": len(held), "n_ids": len(ids), "ids": ids.tobytes(), "width": ids.itemsize,
                "bounds": coded(np.cumsum([0, *map(len, held)])), "n_null": len(held) - len(known), "first_key": first,
                "keys": coded(known.view(np.uint64) - np.int64(first).view(np.uint64)),
            }
            return pa.RecordBatch.from_pylist([row], schema)

        for batch in batches:
            for piece in pieces(batch, "text"):
                found = texts.encode(piece.column("text"))
                width = np.uint16 if texts.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32
                held += [np.append(ids, np.uint32(end_id)).astype(width) for ids in found]
                keys.append(piece.column("key"))
                if sum(map(len, held)) >= BLOCK_IDS:
                    yield block()
                    held, keys, number = [], [], number + 1
        if held:
            yield block()

    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text_col).alias("text"))
    rows.repartitionByRange("key").sortWithinPartitions("key", "text").mapInArrow(blocks, BLOCKS).write.parquet(path)


def read_token_files(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """One row per written document: key, start (ids before it in all files), n_tokens, ids_crc32 and its ids.

    The checksum is that of the ids as little-endian 32-bit integers. `with_ids` false leaves the ids out.
    """
    fields = "part int, block int, key bigint, at bigint, n_tokens bigint, ids_crc32 bigint" + ", ids array<int>" * with_ids

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for b in (batch.slice(i, 1).to_pylist()[0] for i in range(len(batch))):
                size, nulls = b["n_documents"], b["n_null"]
                bounds = EliasFano(**b["bounds"]).select(np.arange(size + 1)).astype(np.int64)
                keys = (EliasFano(**b["keys"]).select(np.arange(size - nulls)) + np.int64(b["first_key"]).view(np.uint64)).view(np.int64)
                ids = np.frombuffer(b["ids"], f"<u{b['width']}").astype("<u4")
                sums = [zlib.crc32(ids[a:z]) for a, z in zip(bounds, bounds[1:], strict=False)]
                out = {
                    "part": pa.array([b["part"]] * size, pa.int32()), "block": pa.array([b["block"]] * size, pa.int32()),
                    "key": pa.concat_arrays([pa.nulls(nulls, pa.int64()), pa.array(keys)]),
                    "at": pa.array(bounds[:-1]), "n_tokens": pa.array(np.diff(bounds)), "ids_crc32": pa.array(sums, pa.int64()),
                }
                if with_ids:
                    out["ids"] = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids.astype(np.int32)))
                yield pa.RecordBatch.from_pydict(out)

    stored = spark.read.schema(BLOCKS).parquet(path)
    # starts: running totals of the blocks in a part, and of the parts
    parts = stored.groupBy("part").agg(F.sum("n_ids").alias("n"))
    parts = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before_part"))
    in_part = F.sum("n_ids").over(Window.partitionBy("part").orderBy("block")) - F.col("n_ids")
    starts = stored.select("part", "block", in_part.alias("before_block")).join(parts, "part")
    found = stored.drop("n_ids").mapInArrow(documents, fields).join(starts, ["part", "block"])
    start = (F.col("before_part") + F.col("before_block") + F.col("at")).alias("start")
    return found.select("key", start, "n_tokens", "ids_crc32", *["ids"] * with_ids)


def token_file_summary(docs: DataFrame, key: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Writes the token files of all texts to the session's shared folder and describes each document from them."""
    path = os.path.join(work_root(docs.sparkSession), f"token-files-{uuid.uuid4().hex}")
    write_token_files(docs, path, key, text_col)
    return read_token_files(docs.sparkSession, path, with_ids=False).withColumnRenamed("key", key)
