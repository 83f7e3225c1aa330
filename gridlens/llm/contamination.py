"""Benchmark passages in training texts, found by binary search in suffix arrays.

Each piece of the training texts gets a suffix array over its words. Every suffix of the benchmark items is
looked up in it, which gives all verbatim matches and their places. Only suffixes that begin with words of
the benchmark are sorted: others match nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlens.llm.words import map_texts, split_words, with_columns, with_fields

#: Consecutive words that make a match; an item of fewer words has to match whole.
WINDOW = 13
#: Bytes of benchmark text that one pass looks for. Larger benchmarks take several passes.
BLOCK_BYTES = 32 << 20

MATCHES = "array<struct<item_id:string,item_word:bigint,doc_word:bigint,words:bigint>>"


class Passages:
    """The windows of some benchmark items, ready to be looked up."""

    def __init__(self, item_ids: list[str], texts: list[str | None], window: int = WINDOW):
        words = split_words(pa.array(texts, pa.string()))
        self.item_ids, self.vocabulary, self.window = item_ids, words.distinct, window
        starts, found = words.ends - words.counts, {}
        for item, (start, count) in enumerate(zip(starts, words.counts, strict=True)):
            size = min(window, int(count))
            for at in range(int(count) - size + 1 if size else 0):
                key = (words.codes[start + at : start + at + size] + 1).astype(">u4").tobytes()
                found.setdefault((size, key), {}).setdefault(item, at)
        self.shortest = min((size for size, _ in found), default=window)
        self.sizes = np.array([size for size, _ in found], np.int64)
        pad = lambda key, byte: key + byte * (4 * window - len(key))
        self.low = np.array([pad(k, b"\0") for _, k in found], f"S{4 * window}")
        self.high = np.array([pad(k, b"\xff") for _, k in found], f"S{4 * window}")
        self.items = [np.array(list(x.items()), np.int64) for x in found.values()]

    def search(self, texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """For each text its number of words and its matches, by item and place."""
        words = split_words(texts)
        known = np.asarray(pc.fill_null(pc.index_in(words.distinct, value_set=self.vocabulary), -1)) + 1
        # one zero after each text ends its suffixes, as unknown words do
        ids = np.zeros(len(words.codes) + len(texts) + self.window, ">u4")
        text_of = np.repeat(np.arange(len(texts)), words.counts)
        place = np.arange(len(words.codes)) + text_of
        ids[place] = known[words.codes]
        zeros = np.flatnonzero(ids == 0)
        runs = np.diff(zeros, prepend=-1) - 1
        full = runs >= self.shortest
        sizes = runs[full] - self.shortest + 1
        ends = np.cumsum(sizes)
        suffixes = np.arange(ends[-1] if len(ends) else 0) + np.repeat((zeros - runs)[full] - ends + sizes, sizes)
        keys = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(ids, self.window)[suffixes])
        keys = keys.view(f"S{4 * self.window}").reshape(-1)
        order = np.argsort(keys, kind="stable")
        keys, suffixes = keys[order], suffixes[order]
        first, last = np.searchsorted(keys, self.low, "left"), np.searchsorted(keys, self.high, "right")

        hits = [np.empty((0, 4), np.int64)]
        for w in np.flatnonzero(last > first):
            at = suffixes[first[w] : last[w]]
            for item, item_word in self.items[w]:
                hits.append(np.column_stack([np.full(len(at), item), at, np.full(len(at), item_word), np.full(len(at), self.sizes[w])]))
        item, at, item_word, size = np.concatenate(hits).T
        order = np.lexsort((at, item))
        item, at, item_word, size = item[order], at[order], item_word[order], size[order]
        # windows that follow each other make one longer match
        new = np.ones(len(at), bool)
        new[1:] = (np.diff(item) != 0) | (np.diff(at) != 1) | (np.diff(item_word) != 1)
        begin = np.flatnonzero(new)
        stop = np.append(begin[1:], len(at))[: len(begin)] - 1
        length = at[stop] - at[begin] + size[stop]
        bounds = np.concatenate([[0], np.cumsum(words.counts + 1)])
        text = np.searchsorted(bounds, at[begin], "right") - 1
        order = np.lexsort((at[begin], item[begin], text))
        begin, length, text = begin[order], length[order], text[order]
        values = pa.StructArray.from_arrays(
            [
                pa.array(self.item_ids, pa.string()).take(pa.array(item[begin])),
                pa.array(item_word[begin]),
                pa.array(at[begin] - bounds[text]),
                pa.array(length),
            ],
            ["item_id", "item_word", "doc_word", "words"],
        )
        offsets = np.searchsorted(text, np.arange(len(texts) + 1)).astype(np.int32)
        return words.counts, pa.ListArray.from_arrays(pa.array(offsets), values)


def _blocks(benchmark: DataFrame, id_col: str, text_col: str) -> Iterator[tuple[list, list]]:
    """The benchmark in blocks of bounded size, read partition by partition."""
    ids, texts, size = [], [], 0
    rows = benchmark.select(F.col(id_col).cast("string"), F.col(text_col)).where(F.col(text_col).isNotNull())
    for item_id, text in rows.toLocalIterator():
        ids.append(item_id)
        texts.append(text)
        size += len(text.encode())
        if size >= BLOCK_BYTES:
            yield ids, texts
            ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


def find_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window: int = WINDOW,
) -> DataFrame:
    """Adds `n_words` and `passages`, the verbatim matches of each text with benchmark items.

    A match is a stretch of `window` words or more that the text and the item have in common; an item of fewer words
    matches whole. Where the item repeats `window` words, a longer match may be listed in parts. Each has item_id, item_word (where its first words lie in the item), doc_word and
    words. Words are runs of ASCII letters and digits and of all other non-ASCII characters, in lower case for A-Z.
    Null and empty texts have no words and match nothing; so do such items. Repeated item ids count as one
    item each; columns with these two names are replaced.
    """
    spark = docs.sparkSession
    blocks = _blocks(benchmark, item_col, item_text_col)
    ids, texts = next(blocks, ([], []))
    out = _search(docs, spark.sparkContext.broadcast(Passages(ids, texts, window)), text_col)
    for ids, texts in blocks:
        # another pass over what the last one wrote, so that tasks hold one block at a time
        more = out.checkpoint().withColumnRenamed("passages", "_before")
        found = _search(more, spark.sparkContext.broadcast(Passages(ids, texts, window)), text_col)
        out = found.withColumn("passages", F.concat("_before", "passages")).drop("_before")
    return out


def _search(docs: DataFrame, passages, text_col: str) -> DataFrame:
    def work():
        wanted = passages.value

        def apply(batch: pa.RecordBatch) -> pa.RecordBatch:
            counts, found = wanted.search(batch.column(text_col))
            return with_columns(batch, {"n_words": pa.array(counts), "passages": found})

        return apply

    return map_texts(docs, text_col, work, with_fields(docs, f"n_words bigint, passages {MATCHES}"))


def hit_words() -> Column:
    """Words of a text that lie inside any of its `passages`."""
    spans = F.array_sort(F.transform("passages", lambda m: F.struct(m["doc_word"].alias("at"), (m["doc_word"] + m["words"]).alias("end"))))
    start = F.struct(F.lit(0).cast("long").alias("hit"), F.lit(0).cast("long").alias("end"))
    return F.aggregate(
        spans,
        start,
        lambda acc, s: F.struct(
            (acc["hit"] + F.greatest(s["end"] - F.greatest(s["at"], acc["end"]), F.lit(0))).alias("hit"),
            F.greatest(acc["end"], s["end"]).alias("end"),
        ),
        lambda acc: acc["hit"],
    )


def is_contaminated() -> Column:
    """Whether benchmark passages make up a twentieth of a text's words or more."""
    return (hit_words() > 0) & (hit_words() * 20 >= F.col("n_words"))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows whose texts are not contaminated by the benchmark, with the columns they had."""
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col(text_col).alias("text"))
    return find_passages(rows, benchmark).where(~is_contaminated()).select("row.*")


def contamination_summary(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: words, words inside benchmark passages, the items found and whether it is contaminated."""
    found = find_passages(docs.select(key, text_col), benchmark, text_col)
    items = F.array_sort(F.array_distinct(F.transform("passages", lambda m: m["item_id"])))
    return found.select(
        key,
        "n_words",
        hit_words().alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
        F.coalesce(F.array_max(F.transform("passages", lambda m: m["words"])), F.lit(0)).alias("longest_match"),
    )
