"""Byte-pair encodings of every prefix of many strings, by dynamic programming."""

from __future__ import annotations

from collections.abc import Callable, Container

#: Neighbours whose compatibility is remembered; the memory is cleared beyond.
REMEMBERED = 500_000
#: The rank of neighbours that do not merge.
NEVER = float("inf")


class PrefixMerges:
    """The last token of the encoding of each prefix of a string, and the number of tokens.

    The encoding of a prefix is the encoding of a shorter one plus one token, and a token may follow another
    exactly if merging the two strings together leaves them as they are. So the one token that ends a prefix
    follows from the last tokens of the shorter prefixes. Strings that come in sorted order share the work of
    their common prefixes.
    """

    def __init__(self, tokens: Container[str], longest: int, rank: Callable[[str, str], int | None]):
        """tokens: all tokens; rank: the priority of merging two neighbours, lowest first, or None."""
        self.tokens, self.longest, self.rank = tokens, longest, rank
        self.together: dict[tuple[str, str], bool] = {}
        self.text, self.last, self.counts = "", [""], [0]

    def follow(self, text: str) -> list[int]:
        """Token counts of the prefixes of 0, 1, 2, ... symbols. `last` then has each one's last token."""
        kept = 0
        for a, b in zip(text, self.text, strict=False):
            if a != b:
                break
            kept += 1
        last, counts, tokens, longest = self.last, self.counts, self.tokens, self.longest
        del last[kept + 1 :], counts[kept + 1 :]
        for end in range(kept + 1, len(text) + 1):
            for start in range(max(0, end - longest), end):
                token = text[start:end]
                # a single symbol is a token of its own, known or not
                if (token in tokens or start == end - 1) and (not start or self.fits(last[start], token)):
                    last.append(token)
                    counts.append(counts[start] + 1)
                    break
            else:
                raise ValueError(f"no token ends {text[max(0, end - longest) : end]!r}")
        self.text = text
        return counts

    def fits(self, left: str, right: str) -> bool:
        """Whether the two tokens stay as they are when their strings are encoded together."""
        known = self.together.get((left, right))
        if known is None:
            if len(self.together) >= REMEMBERED:
                self.together.clear()
            known = self.together[left, right] = self.rank(left, right) is None and self.merge(left + right, len(left)) == [left, right]
        return known

    def merge(self, text: str, apart: int = 0) -> list[str] | None:
        """The encoding of a short string: the best neighbours merge first, the leftmost of equals.

        Nothing is given as soon as the symbols before and after place `apart` merge, if there is one.
        """
        parts, rank = list(text), self.rank
        ranks = [NEVER if (r := rank(a, b)) is None else r for a, b in zip(parts, parts[1:], strict=False)]
        while ranks and (lowest := min(ranks)) != NEVER:
            at = ranks.index(lowest)
            if at < apart:
                apart -= 1
                if at == apart:
                    return None
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            del ranks[at]
            if at:
                ranks[at - 1] = NEVER if (r := rank(parts[at - 1], parts[at])) is None else r
            if at < len(ranks):
                ranks[at] = NEVER if (r := rank(parts[at], parts[at + 1])) is None else r
        return parts
