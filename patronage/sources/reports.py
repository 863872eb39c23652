"""Delivered segment reports: CSV text in a table, parsed, validated and deduplicated.

Each row of ``report_files`` holds one whole CSV file: a byte-order mark, a header, and up to
18 segment rows, with CRLF or LF line ends, quoted labels, unpadded two-digit-year dates and a
few bad rows. Everything happens on executors with built-in functions: bodies are split into
records by a regular expression that knows quotes, records are parsed with ``from_csv``, and the current figures per key come from one ``max_by`` aggregate
(partial per task, so a key delivered many times never piles up in one place).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from patronage.schema import COUNT_COLUMNS, MONEY, RETAINED_COLUMNS, SUMMARY_COLUMNS, SUMMARY_KEY

_RAW_SCHEMA = ", ".join(f"{c} string" for c in SUMMARY_COLUMNS)
# A CSV field, quoted (with line breaks, and "" for a quote) or up to the next comma or line end,
# and a record of such fields. Nothing here backs up, so a field may have any length.
_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"[^,\n]*+|[^,\n]*+)'
_RECORD = rf"{_FIELD}(?:,{_FIELD})*+(?:\n|\z)"
_DATE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}$"
_WHOLE = r"^[0-9]+$"
_MONEY = r"^[0-9]+(\.[0-9]{1,2})?$"

# Reasons a data row is quarantined, in the order they are checked.
REASONS = ("field_count", "blank_label", "bad_date", "bad_count", "bad_demand")
PROVENANCE = ("delivered_at", "file_name", "line_number")


def report_records(report_files: DataFrame) -> DataFrame:
    """One row per CSV record of every body: file_name, delivered_at, line_number, raw.

    The byte-order mark is dropped, records end in CRLF or LF outside quotes, and an empty last
    line (a body that ends with a line end) is no record. ``line_number`` is the line a record
    starts in, from 1; a record with line breaks in quotes spans several.
    """
    body = F.regexp_replace(F.col("body"), "^\ufeff", "")
    # the pattern always finds one more, empty record at the very end
    found = F.regexp_extract_all(body, F.lit(_RECORD), F.lit(0))
    records = report_files.select("file_name", "delivered_at", F.slice(found, F.lit(1), F.size(found) - 1).alias("records"))
    breaks = lambda text: F.length(text) - F.length(F.replace(text, F.lit("\n")))
    starts = F.aggregate("records", F.array(F.lit(1)), lambda at, r: F.array_append(at, F.element_at(at, -1) + breaks(r)))
    spanning = F.exists("records", lambda r: breaks(r) > 1)
    return (
        records.select("file_name", "delivered_at", F.when(spanning, starts).alias("starts"), F.posexplode("records").alias("pos", "record"))
        .select(
            "file_name",
            "delivered_at",
            F.coalesce(F.get("starts", F.col("pos")), F.col("pos") + 1).cast("int").alias("line_number"),
            F.regexp_replace("record", r"\r?\n\z", "").alias("raw"),
        )
    )


def _blank(c: Column) -> Column:
    return F.coalesce(c, F.lit("")) == ""


def _whole(c: Column) -> Column:
    return F.coalesce(c.rlike(_WHOLE) & c.try_cast("bigint").isNotNull(), F.lit(False))


def _date(c: Column) -> Column:
    return F.when(c.rlike(_DATE), F.try_to_date(c, "M/d/yy"))


def parse_report_rows(report_files: DataFrame) -> DataFrame:
    """Every data row (not the header) with its checks: provenance, raw text, ``reason`` (NULL
    when valid) and the typed summary columns (meaningful only when valid)."""
    records = report_records(report_files).where(F.col("line_number") >= 2)
    # a record with another number of fields comes back in the column for malformed ones
    options = {"escape": '"', "quote": '"', "multiLine": "true", "columnNameOfCorruptRecord": "_malformed"}
    parsed = records.withColumn("f", F.from_csv(F.col("raw"), f"{_RAW_SCHEMA}, _malformed string", options))
    v = {c: F.col(f"f.{c}") for c in SUMMARY_COLUMNS}
    counts_ok = F.lit(True)
    for c in COUNT_COLUMNS:
        ok = _whole(v[c])
        if c in RETAINED_COLUMNS:
            ok = ok | _blank(v[c])
        counts_ok = counts_ok & ok
    demand_ok = F.coalesce(v["demand"].rlike(_MONEY) & v["demand"].try_cast(MONEY).isNotNull(), F.lit(False))
    reason = (
        F.when((F.col("raw") == "") | F.col("f").isNull() | F.col("f._malformed").isNotNull(), "field_count")
        .when(_blank(v["category"]) | _blank(v["segment"]), "blank_label")
        .when(_date(v["period_start"]).isNull() | _date(v["period_end"]).isNull(), "bad_date")
        .when(~counts_ok, "bad_count")
        .when(~demand_ok, "bad_demand")
    )
    typed = []
    for fld in T.StructType.fromDDL(_typed_ddl()).fields:
        c = v[fld.name]
        if fld.name in ("period_start", "period_end"):
            typed.append(_date(c).alias(fld.name))
        elif fld.name in ("category", "segment"):
            typed.append(c.alias(fld.name))
        else:
            typed.append(F.when(~_blank(c), c.try_cast(fld.dataType)).alias(fld.name))
    return parsed.select("file_name", "delivered_at", "line_number", "raw", reason.alias("reason"), *typed)


def _typed_ddl() -> str:
    types = {"category": "string", "segment": "string", "period_start": "date", "period_end": "date", "demand": "decimal(18,2)"}
    return ", ".join(f"{c} {types.get(c, 'bigint')}" for c in SUMMARY_COLUMNS)


def quarantined_report_rows(report_files: DataFrame) -> DataFrame:
    """Every invalid data row: where it came from, its text, and the first check it fails."""
    return rejected(parse_report_rows(report_files))


def rejected(parsed: DataFrame) -> DataFrame:
    """The invalid ones of parsed rows."""
    return parsed.where(F.col("reason").isNotNull()).select("file_name", "line_number", "raw", "reason")


def accepted(parsed: DataFrame) -> DataFrame:
    """The valid ones of parsed rows, with their provenance (delivered_at, file_name, line_number)."""
    return parsed.where(F.col("reason").isNull()).select(*SUMMARY_COLUMNS, *PROVENANCE)


def latest_per_key(rows: DataFrame) -> DataFrame:
    """Keep, per (category, segment, period_end), the row of the latest delivery.

    Latest means greatest (delivered_at, file_name, line_number); the provenance columns stay.
    """
    others = [c for c in rows.columns if c not in SUMMARY_KEY]
    order = F.struct(*[F.col(c) for c in PROVENANCE])
    return rows.groupBy(*SUMMARY_KEY).agg(F.max_by(F.struct(*others), order).alias("r")).select(
        *SUMMARY_KEY, *[F.col(f"r.{c}").alias(c) for c in others]
    ).select(*SUMMARY_COLUMNS, *PROVENANCE)


def load_segment_reports(report_files: DataFrame) -> DataFrame:
    """The segment summary from delivered reports: the latest valid figures per key.

    Labels are kept exactly as written (without CSV quoting); figures are copied, not checked
    against each other. Re-sent copies of a file change nothing.
    """
    return latest_per_key(accepted(parse_report_rows(report_files))).select(*SUMMARY_COLUMNS)


def summary_versions(report_files: DataFrame) -> DataFrame:
    """Every state of the delivered figures with the time it was current.

    A delivery starts a version of its key when its figures differ from those delivered before;
    of several rows delivered at one time, the one that ``latest_per_key`` prefers counts.
    ``valid_to`` is the start of the next version, NULL for the current one. So the rows valid at
    a moment are the summary as it was loaded then.
    """
    figures = F.struct(*[c for c in SUMMARY_COLUMNS if c not in SUMMARY_KEY])
    delivered = accepted(parse_report_rows(report_files)).groupBy(*SUMMARY_KEY, "delivered_at").agg(
        F.max_by(figures, F.struct("file_name", "line_number")).alias("figures")
    )
    history = Window.partitionBy(*SUMMARY_KEY).orderBy("delivered_at")
    changed = delivered.withColumn("before", F.lag("figures").over(history)).where(~F.col("figures").eqNullSafe(F.col("before")))
    return changed.withColumn("valid_to", F.lead("delivered_at").over(history)).select(*SUMMARY_KEY, "figures.*", F.col("delivered_at").alias("valid_from"), "valid_to").select(
        *SUMMARY_COLUMNS, "valid_from", "valid_to"
    )


def report_load_log(report_files: DataFrame) -> DataFrame:
    """Per delivered file: data rows, valid rows, rejected rows, and rows that are current."""
    rows = parse_report_rows(report_files)
    chosen = latest_per_key(rows.where(F.col("reason").isNull()).select(*SUMMARY_COLUMNS, *PROVENANCE)).select(
        "file_name", "line_number", F.lit(1).alias("_current")
    )
    per_file = (
        rows.join(chosen, ["file_name", "line_number"], "left")
        .groupBy("file_name")
        .agg(
            F.count(F.lit(1)).alias("data_rows"),
            F.count_if(F.col("reason").isNull()).alias("valid_rows"),
            F.count(F.col("_current")).alias("current_rows"),
        )
    )
    return (
        report_files.select("file_name", "delivered_at")
        .join(per_file, "file_name", "left")
        .select(
            "file_name",
            "delivered_at",
            F.coalesce("data_rows", F.lit(0)).cast("int").alias("data_rows"),
            F.coalesce("valid_rows", F.lit(0)).cast("int").alias("valid_rows"),
            (F.coalesce("data_rows", F.lit(0)) - F.coalesce("valid_rows", F.lit(0))).cast("int").alias("rejected_rows"),
            F.coalesce("current_rows", F.lit(0)).cast("int").alias("current_rows"),
        )
    )
