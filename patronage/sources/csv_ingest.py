"""Loading a segment summary delivered as CSV files with the legacy header.

The legacy files carry a byte-order mark, CRLF line ends, quoted labels with commas, header
names with hyphens or a leading digit, unpadded two-digit-year dates and blank retained counts.
``ingest_csv`` reads them with Spark's CSV source, ``normalize_columns`` applies the legacy
renaming (spaces and hyphens to underscores), ``conform_summary`` maps the header to the
summary schema and types, and ``replace_table`` stores the result under a name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from patronage.schema import REPORT_HEADER, SUMMARY_COLUMNS, SUMMARY_SCHEMA
from patronage.sources.store import Warehouse


def ingest_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read CSV files with a header. Without a schema every column is read as text, so that
    nothing depends on type inference; blanks become NULL and quoted fields keep their commas."""
    reader = spark.read.option("header", True).option("quote", '"').option("escape", '"').option("encoding", "UTF-8")
    if schema is not None:
        return reader.schema(schema).csv(path)
    df = reader.csv(path)
    # the reader keeps a byte-order mark in the first header name
    return df.toDF(*[c.lstrip("\ufeff") for c in df.columns])


def normalize_columns(df: DataFrame) -> DataFrame:
    """Replace each space and hyphen in the column names with an underscore."""
    return df.toDF(*[c.replace(" ", "_").replace("-", "_") for c in df.columns])


def _legacy_names() -> list[str]:
    return [c.replace(" ", "_").replace("-", "_") for c in REPORT_HEADER]


def conform_summary(df: DataFrame, date_format: str = "M/d/yy") -> DataFrame:
    """Rename the legacy header (raw or normalized) to the summary columns and cast to their
    types; dates are parsed with ``date_format`` (use four-digit years for dates before 2000)."""
    names = {**dict(zip(REPORT_HEADER, SUMMARY_COLUMNS)), **dict(zip(_legacy_names(), SUMMARY_COLUMNS))}
    missing = [h for h in REPORT_HEADER if h not in df.columns and h.replace(" ", "_").replace("-", "_") not in df.columns]
    if missing:
        raise ValueError(f"missing columns: {missing}")
    renamed = df.select(*[F.col(f"`{c}`").alias(names[c]) for c in df.columns if c in names])
    out = []
    for f in SUMMARY_SCHEMA.fields:
        c = F.trim(F.col(f.name).cast("string"))
        if isinstance(f.dataType, T.DateType):
            out.append(F.to_date(c, date_format).alias(f.name))
        elif isinstance(f.dataType, T.StringType):
            out.append(F.col(f.name).cast("string").alias(f.name))
        else:
            out.append(F.when(c != "", c).cast(f.dataType).alias(f.name))
    return renamed.select(*out)


def replace_table(df: DataFrame, name: str, warehouse: Warehouse) -> DataFrame:
    """Store ``df`` as table ``name``, replacing earlier rows and schema, and register it as a
    temporary view of that name over the stored files."""
    stored = warehouse.replace(df, name)
    stored.createOrReplaceTempView(name)
    return stored
