"""Typing text tables for a sink or a report.

Incoming extracts often arrive as text.  ``conform_schema`` gives a whole
table its declared types in one projection: values that are empty,
malformed or out of range for their type become NULL, as does NaN, and
surrounding white space is ignored.  Text columns pass through unchanged and
no row is dropped or added.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TICKETS_SCHEMA = T.StructType([
    T.StructField("ticket_id", T.StringType()),
    T.StructField("stat_date", T.DateType()),
    T.StructField("unit_id", T.StringType()),
    T.StructField("crew_id", T.StringType()),
    T.StructField("crew_name", T.StringType()),
    T.StructField("stage", T.StringType()),
    T.StructField("cause", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("flag", T.StringType()),
    T.StructField("reported_at", T.TimestampNTZType()),
    T.StructField("restored_at", T.TimestampNTZType()),
    T.StructField("public_transformers", T.LongType()),
    T.StructField("customer_transformers", T.LongType()),
    T.StructField("customers", T.LongType()),
    T.StructField("crew_duration", T.DoubleType()),
    T.StructField("description", T.StringType()),
])


WHITE_SPACE = " \t\n\r\f\v"
# How values of each type are written; anything else is malformed.
DATE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIME = DATE + r"[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?"
WHOLE = r"[+-]?[0-9]+"
DECIMAL = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)"
FORMS = {
    T.DateType: DATE, T.TimestampType: TIME, T.TimestampNTZType: TIME, T.IntegerType: WHOLE, T.LongType: WHOLE,
    T.FloatType: DECIMAL, T.DoubleType: DECIMAL, T.DecimalType: DECIMAL,
}


def conform_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """``df`` (text columns) with the types of ``schema``; unparseable values and NaN become NULL."""
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.StringType):
            cols.append(c.alias(f.name))
            continue
        text = F.btrim(c.cast("string"), F.lit(WHITE_SPACE))
        form = FORMS.get(type(f.dataType))
        if form:
            text = F.when(text.rlike(f"^({form})$"), text)
        cols.append(text.try_cast(f.dataType).alias(f.name))
    return df.select(*cols)


def as_text(df: DataFrame) -> DataFrame:
    """Every column of ``df`` as text: dates yyyy-MM-dd, timestamps yyyy-MM-dd HH:mm:ss[.ffffff], plain decimals."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.DateType):
            cols.append(F.date_format(c, "yyyy-MM-dd").alias(f.name))
        elif isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            cols.append(F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS").alias(f.name))
        elif isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            plain = c.cast("decimal(38,15)").cast("string")
            cols.append(F.when(c.cast("string").contains("E"), plain).otherwise(c.cast("string")).alias(f.name))
        else:
            cols.append(c.cast("string").alias(f.name))
    return df.select(*cols)
