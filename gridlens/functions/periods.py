"""Calendar periods as columns.

Every report is computed per period of a *grain*: day, ISO week, month,
quarter, half-year or year.  A period is carried as three columns so that one
Spark job can compute many periods at once instead of looping on the driver:

* ``period_key``   -- ``yyyyMMdd``, ``yyyyww`` (ISO week of the ISO week-year),
  ``yyyyMM``, ``yyyy0Q``, ``yyyy0H`` or ``yyyy``.  Keys collide across grains
  (``201701`` names a month, a quarter, a half and a week), so the grain always
  travels with the key.
* ``period_start`` -- first day of the period.
* ``period_end``   -- day after the last day (exclusive bound).

The column helpers use only built-in Spark expressions, so they stay inside
whole-stage code generation and do not depend on locale or time zone.  The
small ``py_*`` helpers do the same arithmetic on Python dates; they turn a
caller's ``[start, end)`` range into partition-pruning bounds.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DAY, WEEK, MONTH, QUARTER, HALF, YEAR = "day", "week", "month", "quarter", "half", "year"
GRAINS = (DAY, WEEK, MONTH, QUARTER, HALF, YEAR)
SHORT_GRAINS = (WEEK, MONTH)
LONG_GRAINS = (QUARTER, HALF, YEAR)
# months per period for the month-based grains
_MONTHS = {MONTH: 1, QUARTER: 3, HALF: 6, YEAR: 12}


def _check(grain: str) -> None:
    if grain not in GRAINS:
        raise ValueError(f"unknown grain {grain!r}; expected one of {GRAINS}")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def period_start(date, grain: str) -> Column:
    """First day of the period of ``grain`` that contains ``date``."""
    _check(grain)
    d = _col(date)
    if grain == DAY:
        return d
    if grain == WEEK:
        # dayofweek: Sunday=1 .. Saturday=7; Monday is the ISO week start
        return F.date_sub(d, (F.dayofweek(d) + 5) % 7)
    if grain == MONTH:
        return F.trunc(d, "month")
    if grain == QUARTER:
        return F.trunc(d, "quarter")
    if grain == HALF:
        return F.make_date(F.year(d), F.when(F.month(d) <= 6, 1).otherwise(7), F.lit(1))
    return F.trunc(d, "year")


def period_end(start, grain: str) -> Column:
    """Exclusive end of the period that begins on ``start``."""
    _check(grain)
    s = _col(start)
    if grain == DAY:
        return F.date_add(s, 1)
    if grain == WEEK:
        return F.date_add(s, 7)
    return F.add_months(s, _MONTHS[grain])


def period_key(date, grain: str) -> Column:
    """Text key of the period of ``grain`` that contains ``date``."""
    _check(grain)
    d = _col(date)
    if grain == DAY:
        return F.date_format(d, "yyyyMMdd")
    if grain == WEEK:
        # the ISO week-year is the year of the week's Thursday
        thursday = F.date_add(period_start(d, WEEK), 3)
        return F.concat(F.year(thursday).cast("string"), F.lpad(F.weekofyear(d).cast("string"), 2, "0"))
    if grain == MONTH:
        return F.date_format(d, "yyyyMM")
    if grain == QUARTER:
        return F.concat(F.year(d).cast("string"), F.lit("0"), F.quarter(d).cast("string"))
    if grain == HALF:
        return F.concat(F.year(d).cast("string"), F.when(F.month(d) <= 6, "01").otherwise("02"))
    return F.year(d).cast("string")


def assign_period(df: DataFrame, date_col: str, grain: str, *, keep_end: bool = False) -> DataFrame:
    """Stamp each row with ``grain``, ``period_key`` and ``period_start`` (and ``period_end``)."""
    out = df.withColumn("grain", F.lit(grain)).withColumn(
        "period_key", period_key(date_col, grain)
    ).withColumn("period_start", period_start(date_col, grain))
    if keep_end:
        out = out.withColumn("period_end", period_end("period_start", grain))
    return out


def period_calendar(dates: DataFrame, date_col: str) -> DataFrame:
    """Every period, at all grains, that holds any day from the first to the last of ``dates``.

    Columns: grain, period_key, period_start, period_end (exclusive), last_day, days, hours, hours_before (hours from
    1 January to the start), expected_samples, previous_key (the period just before) and prior_year_key (the key with its
    year lowered by one; NULL for 29 February, and for week 53 after a year of 52 weeks).
    """
    ends = dates.agg(F.min(date_col).alias("lo"), F.max(date_col).alias("hi")).where(F.col("lo").isNotNull())
    days = ends.select(F.explode(F.sequence("lo", "hi")).alias("_day"))
    periods = stamp_all_grains(days, "_day").drop("_day").distinct()
    length, start = F.datediff("period_end", "period_start").cast("long"), F.col("period_start")
    year = F.left("period_key", F.lit(4)).cast("int") - 1
    rest = F.substring("period_key", 5, 4)
    # 28 December always lies in the last week of its year
    last_week = F.weekofyear(F.make_date(year, F.lit(12), F.lit(28)))
    missing = ((F.col("grain") == WEEK) & (rest.try_cast("int") > last_week)) | ((F.col("grain") == DAY) & (rest == "0229"))
    return periods.select(
        "grain", "period_key", "period_start", "period_end", F.date_sub("period_end", 1).alias("last_day"),
        length.alias("days"), (length * 24).alias("hours"),
        (F.datediff(start, F.trunc(start, "year")) * 24).cast("long").alias("hours_before"),
        (length * 96).alias("expected_samples"), period_key_any(F.date_sub(start, 1)).alias("previous_key"),
        F.when(~missing, F.concat(F.lpad(year.cast("string"), 4, "0"), rest)).alias("prior_year_key"),
    )


# --- Python-side helpers for partition bounds --------------------------------------------


def py_date(value) -> _dt.date:
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value))


def _add_months(d: _dt.date, n: int) -> _dt.date:
    m = d.month - 1 + n
    return _dt.date(d.year + m // 12, m % 12 + 1, 1)


def py_period_start(d, grain: str) -> _dt.date:
    _check(grain)
    d = py_date(d)
    if grain == DAY:
        return d
    if grain == WEEK:
        return d - _dt.timedelta(days=d.weekday())
    if grain == MONTH:
        return d.replace(day=1)
    if grain == QUARTER:
        return _dt.date(d.year, 3 * ((d.month - 1) // 3) + 1, 1)
    if grain == HALF:
        return _dt.date(d.year, 1 if d.month <= 6 else 7, 1)
    return _dt.date(d.year, 1, 1)


def py_period_end(start, grain: str) -> _dt.date:
    s = py_date(start)
    if grain == DAY:
        return s + _dt.timedelta(days=1)
    if grain == WEEK:
        return s + _dt.timedelta(days=7)
    return _add_months(s, _MONTHS[grain])


def py_period_span(grain: str, start, end) -> tuple[_dt.date, _dt.date]:
    """Day range ``[lo, hi)`` covered by the periods of ``grain`` beginning in ``[start, end)``."""
    start, end = py_date(start), py_date(end)
    first = py_period_start(start, grain)
    if first < start:
        first = py_period_end(first, grain)
    if end <= first:
        return first, first
    last = py_period_start(end - _dt.timedelta(days=1), grain)
    return first, py_period_end(last, grain)


def py_period_starts(grain: str, start, end) -> list[_dt.date]:
    """Python list of the period starts of ``grain`` beginning in ``[start, end)``."""
    lo, hi = py_period_span(grain, start, end)
    out, cur = [], lo
    while cur < hi:
        out.append(cur)
        cur = py_period_end(cur, grain)
    return out


def py_period_key(d, grain: str) -> str:
    d = py_date(d)
    if grain == DAY:
        return d.strftime("%Y%m%d")
    if grain == WEEK:
        y, w, _ = d.isocalendar()
        return f"{y:04d}{w:02d}"
    if grain == MONTH:
        return d.strftime("%Y%m")
    if grain == QUARTER:
        return f"{d.year:04d}0{(d.month - 1) // 3 + 1}"
    if grain == HALF:
        return f"{d.year:04d}0{1 if d.month <= 6 else 2}"
    return f"{d.year:04d}"


def in_span(col, lo, hi) -> Column:
    """``lo <= col < hi`` on a date column, written so Parquet can prune on it."""
    c = _col(col)
    return (c >= F.lit(py_date(lo))) & (c < F.lit(py_date(hi)))


def stamp_all_grains(df: DataFrame, date_col: str, grains: Iterable[str] = GRAINS) -> DataFrame:
    """One output row per input row and grain, with the period columns of each grain."""
    grains = list(grains)
    structs = [
        F.struct(
            F.lit(g).alias("grain"),
            period_key(date_col, g).alias("period_key"),
            period_start(date_col, g).alias("period_start"),
            period_end(period_start(date_col, g), g).alias("period_end"),
        )
        for g in grains
    ]
    return df.select("*", F.inline(F.array(*structs)))


# --- several grains in one pass ----------------------------------------------------------------


def day_span(spans: dict[str, tuple]) -> tuple[_dt.date, _dt.date]:
    """Smallest day range covering every period of every grain in ``spans`` whole."""
    pairs = [py_period_span(g, s, e) for g, (s, e) in spans.items()]
    pairs = [p for p in pairs if p[1] > p[0]]
    if not pairs:
        d = py_date(next(iter(spans.values()))[0])
        return d, d
    return min(p[0] for p in pairs), max(p[1] for p in pairs)


def stamp_grains(df: DataFrame, date_col: str, spans: dict[str, tuple]) -> DataFrame:
    """One row per input row and grain whose period of ``date_col`` begins in that grain's range.

    A range of ``None`` keeps every period of that grain.

    Adds grain, period_key, period_start.  Facts are reduced per day before
    this expansion, so it multiplies day-level rows, not raw facts.
    """
    structs = [
        F.struct(
            F.lit(g).alias("grain"),
            period_key(date_col, g).alias("period_key"),
            period_start(date_col, g).alias("period_start"),
        )
        for g in spans
    ]
    out = df.select("*", F.inline(F.array(*structs)))
    cond = None
    for g, span in spans.items():
        if span is None:
            c = F.col("grain") == g
        else:
            s, e = span
            c = (F.col("grain") == g) & (F.col("period_start") >= F.lit(py_date(s))) & (
                F.col("period_start") < F.lit(py_date(e))
            )
        cond = c if cond is None else cond | c
    return out.where(cond)


def period_list(spans: dict[str, tuple]) -> Column:
    """Array of (grain, period_start) structs of every period in ``spans``."""
    lists = []
    for g, (s, e) in spans.items():
        lo, hi = py_period_span(g, s, e)
        if lo < hi:
            last = py_period_start(hi - _dt.timedelta(days=1), g)
            step = {DAY: "1 day", WEEK: "7 days"}.get(g) or f"{_MONTHS[g]} months"
            # a sequence keeps the plan small, however many periods there are
            starts = F.sequence(F.lit(lo), F.lit(last), F.expr(f"interval {step}"))
            grain = F.lit(g).alias("grain")
            lists.append(F.transform(starts, lambda p: F.struct(grain, p.alias("period_start"))))
    return F.concat(*lists) if lists else F.array().cast("array<struct<grain:string,period_start:date>>")


def period_key_any(start_col: str = "period_start", grain_col: str = "grain") -> Column:
    """Period key of a period start when the grain is a column."""
    g = F.col(grain_col)
    expr = None
    for gr in GRAINS:
        k = period_key(start_col, gr)
        expr = F.when(g == gr, k) if expr is None else expr.when(g == gr, k)
    return expr


def period_days_any(start_col: str = "period_start", grain_col: str = "grain") -> Column:
    """Number of days of the period beginning on ``start_col`` when the grain is a column."""
    g = F.col(grain_col)
    expr = None
    for gr in GRAINS:
        d = F.datediff(period_end(start_col, gr), F.col(start_col))
        expr = F.when(g == gr, d) if expr is None else expr.when(g == gr, d)
    return expr


def period_months_any(grain_col: str = "grain") -> Column:
    """Number of months of a period when the grain is a column; NULL for days and weeks."""
    return F.coalesce(*[F.when(F.col(grain_col) == g, F.lit(n)) for g, n in _MONTHS.items()])


def period_start_any(date, grain_col: str = "grain") -> Column:
    """Period start of ``date`` when the grain is a column."""
    g = F.col(grain_col)
    expr = None
    for gr in GRAINS:
        s = period_start(date, gr)
        expr = F.when(g == gr, s) if expr is None else expr.when(g == gr, s)
    return expr
