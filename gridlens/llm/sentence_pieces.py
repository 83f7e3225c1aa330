"""Encoding texts with a SentencePiece model, and decoding them.

The distinct words of a batch, marked where a space begins them, are followed in sorted order, as a walk through
their trie: the forward scores of a prefix that two words share are computed once.
"""

from __future__ import annotations

import os
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.llm.merges import PrefixMerges
from gridlens.llm.words import gather, map_texts, split_breaks, with_columns, with_fields

MODEL = "piece_bpe_32k.model"
SPACE = "▁"
#: Encoded words kept from one batch to the next; the memory is cleared beyond.
REMEMBERED = 400_000
#: How much less than the worst piece a character without a piece scores.
UNKNOWN_PENALTY = 10.0


class PrefixViterbi:
    """The best segmentation of strings into pieces, by forward scores over their prefixes.

    With a unigram model every piece may follow any other and the highest total score wins. A byte-pair model
    has no free choice: only neighbours that its merges would leave apart may stand side by side, which leaves
    one path.
    """

    def __init__(self, scores: dict[str, float], byte_pair: bool):
        self.scores, self.longest = scores, max(map(len, scores))
        self.unknown = min(scores.values()) - UNKNOWN_PENALTY
        rank = lambda a, b: None if (s := scores.get(a + b)) is None else -s
        self.merges = PrefixMerges(scores, self.longest, rank) if byte_pair else None
        #: the length of the longest piece that ends in two characters
        self.ends: dict[str, int] = {}
        for piece in scores:
            self.ends[piece[-2:]] = max(len(piece), self.ends.get(piece[-2:], 1))
        self.text, self.best, self.last = "", [0.0], [""]

    def segment(self, text: str) -> list[str]:
        kept = 0
        for a, b in zip(text, self.text, strict=False):
            if a != b:
                break
            kept += 1
        del self.best[kept + 1 :], self.last[kept + 1 :]
        (self._merged if self.merges else self._highest)(text, kept)
        self.text = text
        out, at, last = [], len(text), self.last
        while at:
            piece = last[at]
            out.append(piece)
            at -= len(piece)
        out.reverse()
        return out

    def _merged(self, text: str, kept: int) -> None:
        """Goes on from the first `kept` characters along the one path that merges leave."""
        best, last, scores, ends = self.best, self.last, self.scores, self.ends
        fits, together = self.merges.fits, self.merges.together
        for end in range(kept + 1, len(text) + 1):
            # no piece with this end is longer
            start = end - ends.get(text[end - 2 : end], 1) if end > 1 else 0
            if start < 0:
                start = 0
            while True:
                part = text[start:end]
                score = scores.get(part)
                if score is None and start == end - 1:
                    score = self.unknown
                if score is not None:
                    if not start:
                        break
                    before = last[start]
                    known = together.get((before, part))
                    if fits(before, part) if known is None else known:
                        break
                start += 1
                if start == end:
                    raise ValueError(f"no piece ends {text[:end]!r}")
            best.append(best[start] + score)
            last.append(part)

    def _highest(self, text: str, kept: int) -> None:
        """Goes on from the first `kept` characters with the highest total scores."""
        best, last, scores = self.best, self.last, self.scores
        for end in range(kept + 1, len(text) + 1):
            top, piece = -np.inf, ""
            for start in range(max(0, end - self.longest), end):
                part = text[start:end]
                score = scores.get(part)
                if score is None:
                    if start < end - 1:
                        continue
                    score = self.unknown
                if best[start] + score > top:
                    top, piece = best[start] + score, part
            best.append(top)
            last.append(piece)


class PieceCodec:
    """One model file: texts to piece ids and back."""

    def __init__(self, path: str):
        from sentencepiece import sentencepiece_model_pb2

        model = sentencepiece_model_pb2.ModelProto()
        with open(path, "rb") as file:
            model.ParseFromString(file.read())
        norm, trainer, kinds = model.normalizer_spec, model.trainer_spec, model.SentencePiece.Type
        if norm.precompiled_charsmap or norm.remove_extra_whitespaces or not norm.add_dummy_prefix:
            raise ValueError("only models that keep texts as they are, with a space before them, can be used")
        self.ids = {p.piece: i for i, p in enumerate(model.pieces) if p.type == kinds.NORMAL}
        self.bytes = {int(p.piece[1:-1], 16): i for i, p in enumerate(model.pieces) if p.type == kinds.BYTE}
        if any(SPACE in p.lstrip(SPACE) or "\n" in p for p in self.ids) or len(self.bytes) < 256:
            raise ValueError("pieces must not go beyond a word, and every byte needs one")
        scores = {p.piece: p.score for p in model.pieces if p.type == kinds.NORMAL}
        self.viterbi = PrefixViterbi(scores, trainer.model_type == trainer.ModelType.Value("BPE"))
        surface = [b""] * len(model.pieces)
        for piece, i in self.ids.items():
            surface[i] = piece.replace(SPACE, " ").encode()
        for byte, i in self.bytes.items():
            surface[i] = bytes([byte])
        self.surface = np.frombuffer(b"".join(surface), np.uint8)
        self.surface_bounds = np.concatenate([[0], np.cumsum([len(x) for x in surface])])
        self.known: dict[bytes, bytes] = {}

    def forget(self) -> None:
        """Frees what was remembered of the words so far."""
        self.known.clear()
        if self.viterbi.merges:
            self.viterbi.merges.together.clear()

    def word(self, word: str) -> bytes:
        found = self.viterbi.segment(word.replace(" ", SPACE))
        ids = list(map(self.ids.get, found))
        if None not in ids:
            return array("i", ids).tobytes()
        out = array("i")
        for piece, i in zip(found, ids, strict=True):
            out.extend([self.bytes[b] for b in piece.encode()] if i is None else [i])
        return out.tobytes()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        # the model reads its own sign for a space as one
        codes, ends, words = split_breaks(pc.replace_substring(texts, SPACE, " "))
        # the first word of a text gets a space of its own; an empty text gets nothing
        first = np.concatenate([[0], ends[:-1]])
        words = words + [b" " + words[c] if words[c] else b"" for c in codes[first]]
        codes[first] = len(words) - len(first) + np.arange(len(first))
        if len(self.known) > REMEMBERED:
            self.known.clear()
        for word in sorted({w for w in words if w not in self.known}):
            self.known[word] = self.word(word.decode())
        found = [self.known[w] for w in words]
        bounds = np.concatenate([[0], np.cumsum([len(x) // 4 for x in found])])
        ids, sizes = gather(np.frombuffer(b"".join(found), np.int32), bounds, codes)
        cuts = np.concatenate([[0], np.cumsum(sizes)])[np.concatenate([[0], ends])]
        return pa.ListArray.from_arrays(pa.array(cuts.astype(np.int32)), pa.array(ids))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        cuts = np.asarray(ids.offsets).astype(np.int64)
        flat = np.asarray(ids.values)[cuts[0] : cuts[-1]]
        data, sizes = gather(self.surface, self.surface_bounds, flat)
        bounds = np.concatenate([[0], np.cumsum(sizes)])[cuts - cuts[0]]
        data = data.tobytes()
        # the space that encoding put before the text
        texts = [data[a + (data[a : a + 1] == b" ") : b] for a, b in zip(bounds, bounds[1:], strict=False)]
        return pa.array([t.decode("utf-8", "replace") for t in texts], pa.string())


@lru_cache(2)
def codec(path: str) -> PieceCodec:
    return PieceCodec(path)


def _path(model: str | None) -> str:
    return model or os.path.join(os.environ["TOKENIZER_DIR"], MODEL)


def encode_pieces(docs: DataFrame, text_col: str = "text", model: str | None = None) -> DataFrame:
    """Adds `piece_ids`, the ids of each text's pieces, as the model's own library gives them.

    `model` is the path of a SentencePiece file that every executor can read; it defaults to piece_bpe_32k.model in the
    folder TOKENIZER_DIR. Null and empty texts have no pieces. Rows and their other columns stay; a column named
    `piece_ids` is replaced.
    """
    path = _path(model)

    def work():
        pieces = codec(path)
        return lambda batch: with_columns(batch, {"piece_ids": pieces.encode(batch.column(text_col))})

    return map_texts(docs, text_col, work, with_fields(docs, "piece_ids array<int>"), done=lambda: codec(path).forget())


def decode_pieces(docs: DataFrame, ids_col: str = "piece_ids", model: str | None = None) -> DataFrame:
    """Adds `decoded`, the text that an array of piece ids stands for.

    It equals the encoded text, except that the model's own sign for a space (U+2581) comes back as a space.
    Ids without a text of their own, such as those for the beginning and the end, give nothing; a null array
    gives an empty text.
    """
    path = _path(model)

    def work():
        pieces = codec(path)

        def apply(batch: pa.RecordBatch) -> pa.RecordBatch:
            ids = batch.column(ids_col)
            ids = pa.array(ids.to_pylist(), ids.type) if ids.null_count else ids
            return with_columns(batch, {"decoded": pieces.decode(ids)})

        return apply

    return map_texts(docs, ids_col, work, with_fields(docs, "decoded string"))


def piece_round_trip(docs: DataFrame, key: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: its piece ids, their number, the text decoded from them, and whether that is the text itself."""
    encoded = decode_pieces(encode_pieces(docs.select(key, text_col), text_col))
    return encoded.select(
        key,
        F.size("piece_ids").cast("long").alias("n_pieces"),
        "piece_ids",
        "decoded",
        (F.col("decoded") == F.coalesce(text_col, F.lit(""))).alias("same_text"),
    )
