"""Texts as arrays of word numbers, batch by batch, for work that runs in numpy inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

#: Bytes of text handled at once inside a task; a longer text is handled alone.
PIECE_BYTES = 4 << 20

#: A-Z in lower case; other ASCII characters that are no letters or digits separate words.
LOWER_WORDS = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)

# White space as Unicode has it, for a pattern without its own class.
WHITE = r"\s\x{b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
LONE_BREAK = regex.compile(r"(?<=\S)[ \n](?=\S)")
BREAK_TO_CUT = bytes(0xFF if b in b" \n" else b for b in range(256))


class Words(NamedTuple):
    codes: np.ndarray  #: for each word of all texts, its place in `distinct`
    ends: np.ndarray  #: for each text, the number of words up to its end
    distinct: pa.Array  #: the distinct words

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.ends, prepend=0)


def text_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """The UTF-8 bytes of all texts, one after the other, and where each starts and the last ends."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    return (data[int(bounds[0]) : int(bounds[-1])].to_pybytes() if data else b""), bounds - bounds[0]


def from_bytes(data: bytes, bounds: np.ndarray) -> pa.Array:
    """The reverse of `text_bytes`."""
    return pa.Array.from_buffers(
        pa.large_string(), len(bounds) - 1, [None, pa.py_buffer(np.ascontiguousarray(bounds, np.int64)), pa.py_buffer(data)]
    )


def split_words(texts: pa.Array, table: bytes | None = LOWER_WORDS, keep_empty: bool = False) -> Words:
    """Words between single spaces, after replacing bytes by the table. Nulls have no words."""
    if table:
        data, bounds = text_bytes(texts)
        texts = from_bytes(data.translate(table), bounds)
    parts = pc.split_pattern(texts, " ")
    flat, ends = parts.flatten(), np.asarray(parts.offsets)[1:].astype(np.int64) - parts.offsets[0].as_py()
    if not keep_empty:
        keep = np.asarray(pc.binary_length(flat)) > 0
        if not keep.all():
            flat = flat.filter(pa.array(keep))
            ends = np.concatenate([[0], np.cumsum(keep)])[ends]
    coded = flat.dictionary_encode()
    return Words(np.asarray(coded.indices), ends, coded.dictionary)


class Breaks(NamedTuple):
    codes: np.ndarray  #: for each part of all texts, its place in `parts`
    ends: np.ndarray  #: for each text, the number of parts up to its end
    parts: list[bytes]  #: the distinct parts, in UTF-8


def split_breaks(texts: pa.Array) -> Breaks:
    """Texts cut before every single space or line break that has other characters on both sides.

    Nothing is lost: the parts of a text make up the text. Other white space stays inside a part. A text has at
    least one part, which may be empty.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    uneven = np.asarray(pc.match_substring_regex(texts, f"[ \\n][{WHITE}]|[{WHITE}][ \\n]|^[ \\n]|[ \\n]$"))
    data, bounds = text_bytes(texts)
    cut = data.translate(BREAK_TO_CUT)
    if uneven.any():
        rows = [cut[a:b] for a, b in zip(bounds, bounds[1:], strict=False)]
        for i in np.flatnonzero(uneven):
            rows[i] = b"\xff".join(x.encode() for x in LONE_BREAK.split(data[bounds[i] : bounds[i + 1]].decode()))
        cut = b"".join(rows)
    buffers = [None, pa.py_buffer(np.ascontiguousarray(bounds)), pa.py_buffer(cut)]
    found = pc.split_pattern(pa.Array.from_buffers(pa.large_binary(), len(texts), buffers), b"\xff")
    ends = np.asarray(found.offsets)[1:].astype(np.int64)
    first = np.concatenate([[0], ends[:-1]])
    flat = found.flatten()
    coded, sizes = flat.dictionary_encode(), np.asarray(pc.binary_length(flat)).astype(np.int64)
    # all parts but the first of a text begin with the break before them
    begins = np.cumsum(sizes + 1) - sizes - 1 - np.repeat(np.arange(len(texts)), ends - first)
    kind = (np.frombuffer(data + b" ", np.uint8)[np.maximum(begins - 1, 0)] == 10).astype(np.int64)
    kind[first] = 2
    used, codes = np.unique(np.asarray(coded.indices) * np.int64(3) + kind, return_inverse=True)
    distinct = coded.dictionary.to_pylist()
    return Breaks(codes, ends, [(b" ", b"\n", b"")[u % 3] + distinct[u // 3] for u in used.tolist()])


def pieces(batch: pa.RecordBatch, text_col: str, limit: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in slices of at most `limit` bytes of text (or list elements), or one row."""
    column = batch.column(text_col)
    length = pc.list_value_length if pa.types.is_list(column.type) else pc.binary_length
    sizes = np.asarray(pc.fill_null(length(column), 0)).astype(np.int64)
    total, start = np.cumsum(sizes), 0
    while start < len(sizes):
        done = total[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(total, done + limit, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def map_texts(
    df: DataFrame,
    text_col: str,
    work: Callable[[], Callable[[pa.RecordBatch], pa.RecordBatch]],
    schema: StructType | str,
    limit: int = PIECE_BYTES,
    done: Callable[[], None] | None = None,
) -> DataFrame:
    """Applies a function to every piece of a DataFrame's batches. `work` makes the function, once a task.

    `done` is called at the end of a task: Python processes outlive it, and so does what they remember.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        apply = work()
        for batch in batches:
            for piece in pieces(batch, text_col, limit):
                yield apply(piece)
        if done:
            done()
            pa.default_memory_pool().release_unused()

    return df.mapInArrow(run, schema)


def gather(values: np.ndarray, bounds: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """values[bounds[c] : bounds[c + 1]] for each code c, one after the other, and how many each gave."""
    sizes = np.diff(bounds)[codes]
    ends = np.cumsum(sizes)
    at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(bounds[codes] - ends + sizes, sizes)
    return values[at], sizes


def with_columns(batch: pa.RecordBatch, columns: dict[str, pa.Array]) -> pa.RecordBatch:
    """The batch with columns added, or replaced where the name is taken."""
    kept = {n: c for n, c in zip(batch.schema.names, batch.columns, strict=True) if n not in columns}
    return pa.RecordBatch.from_pydict(kept | columns)


def with_fields(df: DataFrame, fields: str) -> StructType:
    """The schema of `df` with fields added at the end, or replaced where the name is taken."""
    new = StructType.fromDDL(fields)
    return StructType([f for f in df.schema if f.name not in new.names] + list(new))
