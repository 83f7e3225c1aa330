"""Places where a pattern matches a text, as columns: built-in functions only."""

from __future__ import annotations

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Running sums are built block by block, so that their cost stays linear in the array's length.
BLOCK = 256


def named(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)`, where the value is worked out once and not at every place that it is used in."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def running_totals(values: Column, combine: Callable[[Column, Column], Column] = operator.add) -> Column:
    """The sums of the first 1, 2, 3, ... values of an array of longs, or what else combines them, such as the greatest."""
    nothing = F.lit(0).cast("long")

    def scan(block: Column) -> Column:
        start = F.struct(nothing.alias("total"), F.array().cast("array<bigint>").alias("sums"))
        return F.aggregate(
            block,
            start,
            lambda acc, x: F.struct(
                combine(acc["total"], x).alias("total"), F.array_append(acc["sums"], combine(acc["total"], x)).alias("sums")
            ),
            lambda acc: acc["sums"],
        )

    def total(block: Column) -> Column:
        return F.aggregate(block, nothing, lambda acc, x: combine(acc, x))

    def shifted(x: Column) -> Column:
        blocks, before = x["blocks"], x["before"]
        return F.flatten(F.transform(blocks, lambda block, i: named(F.get(before, i), lambda b: F.transform(scan(block), lambda v: combine(b, v)))))

    def in_blocks(blocks: Column) -> Column:
        before = scan(F.concat(F.array(nothing), F.transform(blocks, total)))
        return named(F.struct(blocks.alias("blocks"), before.alias("before")), shifted)

    def cut(values: Column) -> Column:
        starts = F.sequence(F.lit(0), F.ceil(F.size(values) / F.lit(BLOCK)).cast("int") - 1)
        return named(F.transform(starts, lambda b: F.slice(values, b * BLOCK + 1, BLOCK)), in_blocks)

    return named(values, lambda v: F.when(F.size(v) > 0, cut(v)).otherwise(F.array().cast("array<bigint>")))


def matches(text: Column, pattern: str, group: int = 0, context: int = 0) -> Column:
    """Every leftmost, non-overlapping match of a Java pattern that never matches the empty string.

    An array of structs: start and end (code points, end exclusive), value (the match), part (its group
    `group`) and near (up to `context` code points on either side, cut at the neighbouring matches).
    A null text has none.
    """
    value = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    part = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else value

    def placed(x: Column) -> Column:
        gaps, found, parts = x["gaps"], x["found"], x["parts"]
        steps = F.transform(found, lambda m, i: (F.length(F.get(gaps, i)) + F.length(m)).cast("long"))

        def near(i: Column) -> Column:
            if not context:
                return F.lit("")
            return F.concat_ws(" ", F.right(F.get(gaps, i), F.lit(context)), F.left(F.get(gaps, i + 1), F.lit(context)))

        def with_ends(ends: Column) -> Column:
            return F.transform(
                found,
                lambda m, i: F.struct(
                    (F.get(ends, i) - F.length(m)).alias("start"), F.get(ends, i).alias("end"), m.alias("value"),
                    F.get(parts, i).alias("part"), near(i).alias("near"),
                ),
            )

        return named(running_totals(steps), with_ends)

    work = F.struct(F.split(text, pattern, -1).alias("gaps"), value.alias("found"), part.alias("parts"))
    return F.when(text.rlike(pattern), named(work, placed)).otherwise(
        F.array().cast("array<struct<start:bigint,end:bigint,value:string,part:string,near:string>>")
    )


def of_kind(found: Column, kind: str, order: int, score: Callable[[Column], Column] | None = None) -> Column:
    """The matches as spans: kind, its place in the listing, start, end and a score from 0 to 1."""
    return F.transform(
        found,
        lambda m: F.struct(
            m["start"].alias("start"),
            F.lit(order).alias("order"),
            m["end"].alias("end"),
            F.lit(kind).alias("kind"),
            (score(m) if score else F.lit(1.0)).cast("double").alias("score"),
        ),
    )


SPANS = "array<struct<start:bigint,order:int,end:bigint,kind:string,score:double>>"


def listed(spans: Column) -> Column:
    """kind:start:end of each span, joined by commas in the array's order."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))),
        ",",
    )


def replaced(text: Column, spans: Column, mask: str) -> Column:
    """The text with all spans (sorted by start) replaced by the mask; spans that overlap become one."""
    size = 4096

    def between(parts: Column, start: Column, end: Column) -> Column:
        # the text is cut into parts first, as finding a place in a long text takes long
        first, last = (F.floor(at / size).cast("int") for at in (start, end))
        inside = F.substring(F.get(parts, first), start % size + 1, end - start)
        across = F.concat(
            F.substring(F.get(parts, first), start % size + 1, F.lit(size)), F.array_join(F.slice(parts, first + 2, last - first - 1), ""),
            F.coalesce(F.substring(F.get(parts, last), F.lit(1), end % size), F.lit("")),
        )
        return F.when(first == last, inside).otherwise(across)

    def build(x: Column) -> Column:
        parts, spans, ends = x["parts"], x["spans"], x["ends"]
        done = lambda i: F.coalesce(F.get(ends, i - 1), F.lit(0).cast("long"))
        pieces = F.transform(
            spans, lambda s, i: F.when(s["start"] >= done(i), F.concat(between(parts, done(i), s["start"]), F.lit(mask))).otherwise("")
        )
        return F.concat(F.array_join(pieces, ""), between(parts, F.element_at(ends, -1), F.length(text).cast("long")))

    parts = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{size}}}"), F.lit(0))
    ends = running_totals(F.transform(spans, lambda s: s["end"]), F.greatest)
    work = F.struct(parts.alias("parts"), spans.alias("spans"), ends.alias("ends"))
    return F.when(F.size(spans) > 0, named(work, build)).otherwise(text)
