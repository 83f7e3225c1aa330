"""Row-level classification rules shared by the reports.

All rules compare codes exactly, as text: ``' 1'`` is not ``'1'``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Area codes: '1' all areas, '2' urban, '3' rural.
AREA_ALL, AREA_URBAN, AREA_RURAL = "1", "2", "3"

# Capacity band edges on the rating: below 100 is band 1, below 315 band 2,
# below 500 band 3, anything else (NULL included) band 4.
BAND_EDGES = (100.0, 315.0, 500.0)

# Repair-time bands of tickets: below 12 hours '401', below 24 hours '402',
# otherwise (NULL included) '403'.
REPAIR_BAND_EDGES = ((12.0, "401"), (24.0, "402"))
REPAIR_BAND_OTHER = "403"

# Ownership code of customer-owned transformers in the registry.
CUSTOMER_OWNED_CODE = "05"


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def area_alarm(rural_flag) -> Column:
    """Area used by completeness, breakdown and feeder unit alarms.

    NULL flag gives NULL (the asset is left out), '1' is rural, anything else urban.
    """
    f = _c(rural_flag)
    return F.when(f.isNull(), F.lit(None).cast("string")).when(f == "1", AREA_RURAL).otherwise(AREA_URBAN)


def area_trip(rural_flag) -> Column:
    """Area used by trips and device populations: '0' is urban, anything else (NULL too) rural."""
    f = _c(rural_flag)
    return F.when(f.isNotNull() & (f == "0"), AREA_URBAN).otherwise(AREA_RURAL)


def area_rollup(rural_flag) -> Column:
    """Area used by transformer alarm rollups: '0' urban, '1' rural, other values passed through."""
    f = _c(rural_flag)
    return F.when(f == "0", AREA_URBAN).when(f == "1", AREA_RURAL).otherwise(f)


def ownership(ownership_code) -> Column:
    """'2' for customer-owned transformers, '1' (public) for anything else, NULL included."""
    o = _c(ownership_code)
    return F.when(o.isNotNull() & (o == CUSTOMER_OWNED_CODE), "2").otherwise("1")


def capacity_band(rating, edges=BAND_EDGES) -> Column:
    """Band 1.. len(edges)+1 from the rating; NULL falls in the last band."""
    r = _c(rating)
    expr = None
    for i, edge in enumerate(edges, start=1):
        cond = r.isNotNull() & (r < F.lit(edge))
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr.otherwise(F.lit(len(edges) + 1)).cast("int")


def hours_between(start, end) -> Column:
    """Hours from ``start`` to ``end`` to the microsecond; NULL if either is NULL."""
    return F.timestamp_diff("MICROSECOND", _c(start), _c(end)).cast("double") / F.lit(3_600_000_000.0)


def repair_band(hours) -> Column:
    h = _c(hours)
    expr = None
    for edge, band in REPAIR_BAND_EDGES:
        cond = h.isNotNull() & (h < F.lit(edge))
        expr = F.when(cond, F.lit(band)) if expr is None else expr.when(cond, F.lit(band))
    return expr.otherwise(F.lit(REPAIR_BAND_OTHER))
