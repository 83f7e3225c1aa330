"""Token ids of whole texts by byte-pair vocabularies, many times faster than by the vocabulary's own library.

The vocabulary files are those of the `tokenizers` library, and so are the ids. The merges themselves run in `tiktoken`,
which takes tokens as bytes with their priorities. Texts that this cannot read in the same way are left to `tokenizers`.
"""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from gridlens.llm.token_counts import byte_alphabet

#: How byte-level vocabularies cut a text before merging.
BYTE_PARTS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Stands for the end of a word.
END = "\x01"
#: How word vocabularies cut a text; white space is dropped. One kind of part after the other is much faster, but only
#: right where no letter follows an apostrophe.
WORD_PARTS = r"('s|'t|'re|'ve|'m|'ll|'d|\pL+|\pN|[^\s\pL\pN]+)"
WORD_KINDS = [r"(\pL+)", r"(\pN)", rf"([^\s\pL\pN{END}]+)"]
#: Characters whose lower case and normal form are plain: ASCII, Latin, Cyrillic and Chinese letters, common signs.
PLAIN = (
    r"\n\r\t\x20-\x7e\x{a1}-\x{12f}\x{131}-\x{17f}\x{400}-\x{45f}\x{2010}-\x{2027}\x{2030}-\x{205e}\x{20a0}-\x{20bf}\x{4e00}-\x{9fff}"
)


class Encoder:
    """Ids of texts for one vocabulary file, without special tokens added."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            data = json.load(file)
        suffix = data["model"]["end_of_word_suffix"] or ""
        special = {t["content"]: t["id"] for t in data["added_tokens"]}
        self.words = bool(suffix)
        letters = {letter: byte for byte, letter in byte_alphabet().items()}
        # ids follow the order of merges, so they are the priorities too
        ranks = {}
        for token, number in data["model"]["vocab"].items():
            if token not in special:
                stem = token.removesuffix(suffix)
                ranks[bytes(letters[ord(c)] for c in stem) + END.encode() * (stem != token)] = number
        pattern = rf"[^\s{END}]+{END}" if self.words else BYTE_PARTS
        self.special = {} if self.words else special
        self.merges = tiktoken.Encoding("vocabulary", pat_str=pattern, mergeable_ranks=ranks, special_tokens=self.special)

    def _alone(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)

    def _fast(self, text: str) -> np.ndarray:
        try:
            return self.merges.encode_to_numpy(text, allowed_special="all")
        except ValueError:  # very long white space
            return self._alone(text)

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text. A null text has none."""
        texts = pc.fill_null(texts, "")
        if not self.words:
            return [self._fast(t) for t in texts.to_pylist()]
        odd = np.asarray(pc.match_substring_regex(texts, rf"[^{PLAIN}]|<\|"))
        lower = pc.utf8_lower(pc.if_else(pa.array(odd), "", texts))
        short = pc.match_substring_regex(lower, r"'\pL")
        marked = pc.if_else(short, "", lower)
        for kind in WORD_KINDS:
            marked = pc.replace_substring_regex(marked, kind, rf"\1{END}")
        marked = pc.if_else(short, pc.replace_substring_regex(pc.if_else(short, lower, ""), WORD_PARTS, rf"\1{END}"), marked)
        found = [self._fast(t) for t in marked.to_pylist()]
        for i in np.flatnonzero(odd):
            found[i] = self._alone(texts[int(i)].as_py())
        return found


@lru_cache(2)
def encoder(path: str) -> Encoder:
    return Encoder(path)
