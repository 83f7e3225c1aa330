"""Documents packed into token sequences of one length, with a proof of how few sequences there can be.

Documents longer than a sequence are cut; what is left of them, and all shorter documents, are packed by best-fit
decreasing, partition by partition. Dual-feasible functions give each partition a number of sequences that no packing can
go below. A partition that reaches it is done, but for its emptiest sequence. The others give all sequences with gaps to a
next pass, where documents of different partitions meet and are packed again.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.llm.encoders import encoder
from gridlens.llm.words import map_texts
from gridlens.sources.store import work_root

TOKENIZER = "byte_bpe_50k.json"
LENGTH, END_ID = 1024, 2
#: Pieces that one task packs.
PART_PIECES = 50_000


def cut_documents(
    docs: DataFrame, key: str = "doc_id", text_col: str = "text", tokenizer: str | None = None,
    length: int = LENGTH, end_id: int = END_ID, with_ids: bool = False,
) -> DataFrame:
    """Every document's token ids and the end id, cut into pieces: key, piece, start, length, ids_crc32 and, if asked for, ids.

    All pieces have `length` ids but the first, which takes what is left. `tokenizer` is the path of a vocabulary file that
    every executor can read; it defaults to byte_bpe_50k.json in the folder TOKENIZER_DIR. Null and empty texts are one piece
    with the end id alone. The checksum is that of the ids as little-endian 32-bit integers.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)

    def work():
        vocabulary = encoder(path)

        def apply(batch: pa.RecordBatch) -> pa.RecordBatch:
            rows, pieces, starts, ends, sums, held = [], [], [], [], [], []
            for row, found in enumerate(vocabulary.encode(batch.column(text_col))):
                ids = np.append(found, np.uint32(end_id)).astype("<u4")
                at, stop = 0, len(ids) % length or length
                for piece in range(-(-len(ids) // length)):
                    part = ids[at:stop]
                    rows.append(row), pieces.append(piece), starts.append(at), ends.append(stop)
                    sums.append(zlib.crc32(part))
                    if with_ids:
                        held.append(part.astype(np.int32))
                    at, stop = stop, stop + length
            out = {
                key: batch.column(key).take(pa.array(rows, pa.int64())), "piece": pa.array(pieces, pa.int32()),
                "start": pa.array(starts, pa.int64()), "length": pa.array(np.subtract(ends, starts), pa.int64()),
                "ids_crc32": pa.array(sums, pa.int64()),
            }
            if with_ids:
                sizes = np.cumsum([0, *map(len, held)]).astype(np.int32)
                out["ids"] = pa.ListArray.from_arrays(pa.array(sizes), pa.array(np.concatenate([np.empty(0, np.int32), *held])))
            return pa.RecordBatch.from_pydict(out)

        return apply

    fields = f"`{key}` {docs.schema[key].dataType.simpleString()}, piece int, start bigint, length bigint, ids_crc32 bigint"
    return map_texts(docs.select(key, text_col), text_col, work, fields + ", ids array<int>" * with_ids)


@lru_cache(4)
def _dual_feasible(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Functions of a size whose values add up to one at most over any sizes that fit one sequence.

    One row per function and one column per size up to `length`, in whole numbers, and the value that counts as one.
    """
    sizes, rows, ones = np.arange(length + 1), [], []
    for least in range(length // 2 + 1):  # sizes below `least` count nothing, so those they could join count whole
        rows.append(np.where(sizes < least, 0, np.where(sizes > length - least, length, sizes)))
        ones.append(length)
    for k in range(1, 33):  # sizes rounded to parts of k
        parts, rest = np.divmod((k + 1) * sizes, length)
        rows.append(np.where(rest == 0, k * sizes, parts * length))
        ones.append(k * length)
    return np.array(rows), np.array(ones)


def fewest_sequences(sizes: np.ndarray, length: int = LENGTH) -> int:
    """A number of sequences that no packing of these sizes can go below."""
    values, ones = _dual_feasible(length)
    return int((-(-(values @ np.bincount(sizes, minlength=length + 1)) // ones)).max())


def best_fit_decreasing(sizes: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packs the largest sizes first, each where it leaves the least space.

    Gives for each size its sequence and its place there, and for each sequence the space left.
    """
    sequence, offset = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    with_space: list[list[int]] = [[] for _ in range(length + 1)]
    spaces, left = 0, []  # bit s of `spaces`: some sequence has space s
    for i in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[i])
        fits = spaces >> size
        if fits:
            space = size + (fits & -fits).bit_length() - 1
            into = with_space[space].pop()
            if not with_space[space]:
                spaces ^= 1 << space
        else:
            into, space = len(left), length
            left.append(length)
        sequence[i], offset[i] = into, length - space
        left[into] = space - size
        if space > size:
            with_space[space - size].append(into)
            spaces |= 1 << (space - size)
    return sequence, offset, np.array(left, np.int64)


def _pack_part(length: int, turn: int):
    """Packs one partition again; the old packing stays unless the new one has fewer sequences."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches).combine_chunks()
        sizes = np.asarray(rows["length"])
        bound = fewest_sequences(sizes, length)
        sequence, offset, left = best_fit_decreasing(sizes, length)
        ids = (np.int64(turn) << 56) + (np.int64(rows["part"][0].as_py()) << 32) + sequence
        old, places = np.unique(np.asarray(rows["sequence_id"]), return_inverse=True)
        if turn and len(old) <= len(left):
            ids, offset, sequence = old[places], np.asarray(rows["offset"]), places
            left = length - np.bincount(places, sizes, len(old)).astype(np.int64)
        if len(left) == bound:
            gives = np.arange(len(left)) == np.argmax(left)
        else:
            gives = left > 0
        new = {"sequence_id": pa.array(ids), "offset": pa.array(offset), "gives": pa.array(gives[sequence])}
        yield from pa.table({n: new.get(n, rows[n]) for n in rows.schema.names}).to_batches()

    return run


def pack_pieces(pieces: DataFrame, length: int = LENGTH) -> DataFrame:
    """Adds `sequence_id` and `offset` to pieces (rows with a `length` from 1 to `length`); other columns stay.

    The pieces of a sequence lie side by side from offset 0 on. The passes end when their documents fit one partition,
    or when a pass saves no sequence. Each pass is written to the session's checkpoint folder.
    """
    work_root(pieces.sparkSession)
    own = {"part": F.lit(0), "gives": F.lit(True), "sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")}
    full = pieces.where(F.col("length") == length).withColumns(own)
    packed = full.withColumn("sequence_id", -1 - F.monotonically_increasing_id())
    waiting = pieces.where(F.col("length") < length).withColumns(own)
    deal, before = F.monotonically_increasing_id(), None
    for turn in range(64):
        rows, sequences = waiting.agg(F.count("*"), F.count_distinct("sequence_id")).first()
        if not rows or turn and before == (rows, sequences):
            break
        parts = -(-rows // PART_PIECES)
        # whole sequences move, so that a partition can keep what it was given
        dealt = waiting.withColumn("part", F.pmod(F.xxhash64(deal), F.lit(parts)).cast("int"))
        done = dealt.groupBy("part").applyInArrow(_pack_part(length, turn), dealt.schema).checkpoint()
        before, deal = (rows, sequences), F.col("sequence_id")
        if parts == 1:
            waiting = done
            break
        packed, waiting = packed.unionAll(done.where("not gives")), done.where("gives")
    return packed.unionAll(waiting).drop("part", "gives")


def pack_documents(
    docs: DataFrame, key: str = "doc_id", text_col: str = "text", tokenizer: str | None = None,
    length: int = LENGTH, end_id: int = END_ID, with_ids: bool = False,
) -> DataFrame:
    """Packs all documents into few sequences of at most `length` token ids.

    One row per piece: key, piece, start (ids of the document before it), length, ids_crc32, its ids if asked for, sequence_id
    and offset. Only documents longer than a sequence are cut. Null and empty texts take the end id alone; repeated rows,
    and rows with null or equal keys, are documents of their own. Other columns are not read. An empty table gives no rows.
    """
    pieces = cut_documents(docs, key, text_col, tokenizer, length, end_id, with_ids)
    work_root(docs.sparkSession)
    return pack_pieces(pieces.checkpoint(), length)


def sequences(packed: DataFrame) -> DataFrame:
    """The token ids of every sequence, from packed pieces with their ids: sequence_id, ids."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(F.transform(parts, lambda p: p["ids"])).alias("ids"))
