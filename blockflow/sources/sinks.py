"""Writers for stage tables, exports and results.

Writes go to folders the caller names, or to fresh sub-folders of the cluster's
checkpoint folder (`blockflow.session.shared_dir`), and the written table is read
back so that callers work from stored rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Significant digits kept for floats in exported stage CSV files.
EXPORT_SIGNIFICANT_DIGITS = 10


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Writes `df` as Parquet (optionally partitioned) and returns the table read back."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def format_export_value(c: str, dtype: T.DataType) -> F.Column:
    """Export text of one value: blank for null, NaN and infinity; floats to 10 significant digits."""
    col = F.col(c)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        finite = col.isNotNull() & ~F.isnan(col) & (F.abs(col) != F.lit(float("inf")))
        text = F.format_string(f"%.{EXPORT_SIGNIFICANT_DIGITS}g", col)
        # `%g` pads with zeros; drop trailing zeros of the fraction and a bare point.
        mantissa = F.regexp_extract(text, r"^([^eE]*)", 1)
        exponent = F.regexp_extract(text, r"([eE].*)$", 1)
        trimmed = F.when(mantissa.contains("."), F.regexp_replace(mantissa, r"\.?0+$", "")).otherwise(mantissa)
        return F.when(finite, F.concat(trimmed, exponent)).otherwise(F.lit(""))
    if isinstance(dtype, T.TimestampType):
        return F.coalesce(_utc_text(col), F.lit(""))
    return F.coalesce(col.cast("string"), F.lit(""))


def _utc_text(ts):
    """A timestamp as ISO 8601 in UTC, whatever the session's time zone."""
    seconds = F.unix_seconds(ts)
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(seconds / 86_400).cast("int"))
    part = lambda unit, of: F.pmod(F.floor(seconds / unit), F.lit(of)).cast("int")
    clock = F.format_string("T%02d:%02d:%02d+00:00", part(3_600, 24), part(60, 60), part(1, 60))
    return F.when(ts.isNotNull(), F.concat(day.cast("string"), clock))


def export_frame(df: DataFrame, columns: list[str], order_by: str | None = None) -> DataFrame:
    """The text table an export writes: fixed column order, blanks for missing values."""
    types = {f.name: f.dataType for f in df.schema.fields}
    out = df.select(*[format_export_value(c, types[c]).alias(c) for c in columns],
                    *([F.col(order_by).alias("_order")] if order_by else []))
    return out


def write_stage_csv(df: DataFrame, path: str, columns: list[str], order_by: str | None = None) -> DataFrame:
    """Writes a header CSV in fixed column order, sorted by `order_by`, and returns its text rows."""
    text = export_frame(df, columns, order_by)
    if order_by:
        text = text.orderBy("_order").drop("_order")
    text.write.mode("errorifexists").option("header", True).option("escape", '"').option("emptyValue", "").csv(path)
    return df.sparkSession.read.option("header", True).option("escape", '"').csv(path).na.fill("")


def read_stage_csv(spark, path: str, columns: list[str]) -> DataFrame:
    """Reads a header CSV as text; columns absent from the file come back as null."""
    df = spark.read.option("header", True).option("escape", '"').csv(path)
    present = set(df.columns)
    return df.select(*[(F.col(c) if c in present else F.lit(None).cast("string")).alias(c) for c in columns])
