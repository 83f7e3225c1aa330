"""Exact token counts of every prefix of a text.

A byte-level byte-pair encoding splits a text into short pieces and encodes each alone. For every distinct
piece the counts of all its prefixes are computed once, by dynamic programming; a text's table is put
together from those of its pieces. It answers how many tokens any truncation has, and how much text fits a
budget, without encoding again.
"""

from __future__ import annotations

import json
import os
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.llm.merges import PrefixMerges
from gridlens.llm.words import gather, map_texts, split_breaks, with_columns, with_fields

TOKENIZER = "byte_bpe_50k.json"
#: Prefix tables of words kept from one batch to the next; the memory is cleared beyond.
REMEMBERED = 400_000

RUNS = regex.compile(r"(?P<letters>\p{L}+)|\p{N}+|(?P<white>\s+)|[^\s\p{L}\p{N}]+")
CONTRACTION = regex.compile(r"s|t|re|ve|m|ll|d")
#: Most words: letters with or without a space before them, and signs after them.
WORD = regex.compile(r"( ?\p{L}+)([^\s\p{L}\p{N}']*)")


def byte_alphabet() -> dict[int, int]:
    """Bytes as the letters that vocabularies of this kind write for them."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    other = [b for b in range(256) if b not in plain]
    return {b: b for b in plain} | {b: 256 + i for i, b in enumerate(other)}


class PrefixCounter:
    """Token counts of all prefixes of a text, for one vocabulary file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            data = json.load(file)
        vocab = data["model"]["vocab"]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in data["model"]["merges"]]
        ranks = {(a, b): i for i, (a, b) in enumerate(pairs)}
        rank = lambda a, b: ranks.get((a, b))
        self.special = [t["content"] for t in data["added_tokens"]]
        self.markers = regex.compile("|".join(map(regex.escape, self.special)) or r"(?!)")
        self.alphabet = byte_alphabet()
        longest = max(map(len, vocab))
        # one table follows the words in order, the other all that lies between them
        self.words, self.rest = (PrefixMerges(vocab, longest, rank) for _ in range(2))
        self.known: dict[bytes, bytes] = {}
        self.signs = lru_cache(10_000)(lambda signs: self.piece(signs, self.rest))

    def piece(self, text: str, table: PrefixMerges) -> list[int]:
        """Counts at the end of each character of a string that is encoded as one piece."""
        data = text.encode()
        counts = table.follow(data.decode("latin-1").translate(self.alphabet))
        if len(data) == len(text):
            return counts[1:]
        return [counts[i] for i in range(1, len(data) + 1) if i == len(data) or data[i] & 0xC0 != 0x80]

    def plain(self, text: str) -> list[int]:
        """Counts at the end of each character of a text without special tokens."""
        if m := WORD.fullmatch(text):
            word, signs = m.groups()
            out = self.piece(word, self.words)
            return out + [out[-1] + n for n in self.signs(signs)] if signs else out
        out, done, lead = [], 0, ""
        runs = list(RUNS.finditer(text))
        for i, run in enumerate(runs):
            part = run[0]
            if run["white"]:
                counts = self.piece(part, self.rest)
                out += [done + n for n in counts]
                if i + 1 < len(runs):  # the last character stands alone, or with what follows if it is a space
                    done += counts[-2] if len(part) > 1 else 0
                    lead = " " if part[-1] == " " else ""
                    done += 0 if lead else self.piece(part[-1], self.rest)[-1]
                continue
            short = i and not lead and runs[i - 1][0] == "'" and runs[i - 1].start() == self.quote and run["letters"]
            if short and (m := CONTRACTION.match(part)):
                out += [done + n for n in self.piece(part[: m.end() - 1], self.words)] if m.end() > 1 else []
                done += self.piece("'" + m[0], self.rest)[-1] - 1
                out.append(done)
                part = part[m.end() :]
                if not part:
                    continue
            # an apostrophe that begins a piece may begin a contraction
            self.quote = run.start() if part == "'" and not lead else -1
            counts = self.piece(lead + part, self.words if run["letters"] else self.rest)[len(lead) :]
            out += [done + n for n in counts]
            done += counts[-1]
            lead = ""
        return out

    quote = -1

    def prefixes(self, text: str) -> list[int]:
        """Counts at the end of each character; special tokens count as one where they are complete."""
        out, done, at = [], 0, 0
        for m in self.markers.finditer(text):
            before = self.plain(text[at : m.start()])
            out += [done + n for n in self.plain(text[at : m.end() - 1])]
            done += (before[-1] if before else 0) + 1
            out.append(done)
            at = m.end()
        return out + [done + n for n in self.plain(text[at:])]

    def tables(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The counts of all words, one after the other, and where each begins."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        known = self.known
        for word in sorted({w for w in words if w not in known}):
            known[word] = array("i", self.prefixes(word.decode())).tobytes()
        found = [known[w] for w in words]
        bounds = np.zeros(len(words) + 1, np.int64)
        np.cumsum([len(x) // 4 for x in found], out=bounds[1:])
        return np.frombuffer(b"".join(found), np.int32), bounds

    def count(self, texts: pa.Array) -> pa.ListArray:
        """For each text the counts at the end of each character."""
        codes, ends, words = split_breaks(texts)
        first = np.concatenate([[0], ends[:-1]])
        values, starts = self.tables(words)
        inside, sizes = gather(values, starts, codes)
        totals = np.concatenate([values, [0]])[np.maximum(starts[1:] - 1, 0)] * (np.diff(starts) > 0)
        sums = np.concatenate([[0], np.cumsum(totals[codes])])
        before = sums[:-1] - np.repeat(sums[first], ends - first)
        chars = np.concatenate([[0], np.cumsum(sizes)])[np.concatenate([[0], ends])]
        return pa.ListArray.from_arrays(pa.array(chars.astype(np.int32)), pa.array((inside + np.repeat(before, sizes)).astype(np.int32)))


@lru_cache(2)
def counter(path: str) -> PrefixCounter:
    return PrefixCounter(path)


def count_prefix_tokens(docs: DataFrame, text_col: str = "text", tokenizer: str | None = None) -> DataFrame:
    """Adds `prefix_tokens`: element i is the exact number of tokens of the text's first i characters.

    `tokenizer` is the path of a byte-level byte-pair vocabulary that every executor can read; it defaults to
    byte_bpe_50k.json in the folder TOKENIZER_DIR. Null and empty texts have an empty array. Rows and their
    other columns stay; a column named `prefix_tokens` is replaced.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)

    def work():
        counts = counter(path)
        return lambda batch: with_columns(batch, {"prefix_tokens": counts.count(batch.column(text_col))})

    return map_texts(docs, text_col, work, with_fields(docs, "prefix_tokens array<int>"))


def total_tokens():
    """Tokens of the whole text."""
    return F.coalesce(F.try_element_at("prefix_tokens", F.lit(-1)), F.lit(0)).cast("long")


def tokens_of_first(characters: int):
    """Tokens of the text cut after so many characters."""
    size = F.least(F.size("prefix_tokens"), F.lit(characters))
    return F.when(size > 0, F.get("prefix_tokens", size - 1)).otherwise(0).cast("long")


def characters_within(budget: int):
    """Characters of the longest prefix that takes at most `budget` tokens."""
    fits = F.transform("prefix_tokens", lambda n, i: F.when(n <= budget, i + 1).otherwise(0))
    return F.coalesce(F.array_max(fits), F.lit(0)).cast("long")


def token_count_summary(docs: DataFrame, key: str = "doc_id", text_col: str = "text", limit: int = 1024) -> DataFrame:
    """Per row: bytes, tokens, whether the tokens exceed the limit, and tokens of the first 1,000 characters."""
    counted = count_prefix_tokens(docs.select(key, text_col), text_col)
    return counted.select(
        key,
        F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"),
        total_tokens().alias("n_tokens"),
        (total_tokens() > limit).alias("over_limit"),
        tokens_of_first(1000).alias("n_tokens_of_1000_characters"),
    )
