"""Restating the order-based segment summary as late order lines and header revisions arrive.

A run takes the arrivals since the last run (lines by ``loaded_at``, header versions by
``updated_at``, up to a cut-off), applies them to the fact stores as the fact stream does, and
re-derives only what they can change:

- the affected customers are those of the touched orders, before and after the change (a
  revision can move an order to another customer);
- every figure of the summary is a count or a sum over customers, so what the affected customers
  contributed before is taken off the stored rows and what they contribute now is added;
- only the period partitions whose rows changed are rewritten, so rows are updated, inserted,
  or deleted when their segment became empty.

The first run, and one with other period ends or band edges than the stored summary has, builds
the summary from all facts.

Progress is written last: everything strictly before the cut-off is applied, and which version
of each table holds it. A run first goes back to those versions, so whatever an interrupted run
wrote is undone and done again in full. The warehouse folder belongs to this job alone.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.functions.calendar import OCTOBER_YEAR_ENDS
from patronage.operators.segments import segment_members, summarize_members
from patronage.schema import REPORT_BAND_EDGES, SUMMARY_COLUMNS, SUMMARY_KEY, SUMMARY_SCHEMA
from patronage.sources.store import PartitionedTable, Warehouse, materialize
from patronage.streaming.facts import FactStores, apply_arrivals

PROGRESS = "restate_progress"
#: The tables a run changes.
TABLES = ("stream_facts", "stream_monthly_revenue", "segment_summary")


def summary_table(warehouse: Warehouse) -> PartitionedTable:
    return PartitionedTable(warehouse, "segment_summary", list(SUMMARY_KEY), "period_end")


def applied_until(warehouse: Warehouse) -> tuple[dt.datetime | None, dt.datetime | None]:
    """(lines, header versions) applied so far: everything strictly before these times."""
    p = warehouse.try_read(PROGRESS)
    if p is None:
        return None, None
    row = p.first()
    return row["lines_before"], row["headers_before"]


def _since(df: DataFrame, col: str, start, until) -> DataFrame:
    kind = df.schema[col].dataType
    cond = F.col(col) < F.lit(until).cast(kind)
    if start is not None:
        cond = cond & (F.col(col) >= F.lit(start).cast(kind))
    return df.where(cond)


def _merged(stored: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """The summary ``stored`` with the figures ``before`` taken off and those ``after`` added."""
    keys = [*SUMMARY_KEY, "period_start"]
    figures = [c for c in SUMMARY_COLUMNS if c not in keys]
    off = before.select(*keys, *[(-F.col(c)).alias(c) for c in figures])
    rows = stored.select(*keys, *figures).unionByName(off).unionByName(after.select(*keys, *figures))
    merged = rows.groupBy(*keys).agg(*[F.sum(c).cast(SUMMARY_SCHEMA[c].dataType).alias(c) for c in figures])
    return merged.where(F.col("customers") > 0).select(*SUMMARY_COLUMNS)


def restate(
    lines: DataFrame,
    headers: DataFrame,
    catalog: DataFrame,
    warehouse: Warehouse,
    until: dt.datetime,
    period_ends: Sequence[dt.date] = OCTOBER_YEAR_ENDS,
    edges: Sequence[float] = REPORT_BAND_EDGES,
) -> DataFrame:
    """Apply the arrivals before ``until`` not yet applied and return the stored summary."""
    spark = lines.sparkSession
    lines_from, headers_from = applied_until(warehouse)
    progress = warehouse.try_read(PROGRESS)
    completed = {} if progress is None else progress.first().asDict()
    for name in TABLES:
        warehouse.restore(name, completed.get("versions", {}).get(name))
    new_lines = _since(lines, "loaded_at", lines_from, until)
    new_versions = _since(headers, "updated_at", headers_from, until)
    stores = FactStores(warehouse)

    facts_before = stores.facts.read()
    # the cut-off names the batch, so rerunning it overwrites what it appended before
    apply_arrivals(new_lines, new_versions, catalog, stores, batch=int(until.timestamp() * 1_000_000))
    facts = stores.facts.read()
    if facts is None:
        return spark.createDataFrame([], SUMMARY_SCHEMA)

    table = summary_table(warehouse)
    stored = table.read()

    def summary(of: DataFrame, rows: int) -> DataFrame:
        return summarize_members(segment_members(of, period_ends, None, rows), edges)

    built_for = f"{[str(p) for p in period_ends]} {[float(e) for e in edges]}"
    if stored is None or completed.get("built_for") != built_for:
        fresh = summary(facts, facts.count())
    else:
        touched = new_lines.select("order_id").unionByName(new_versions.select("order_id")).distinct()
        # the customers of these orders before and after the change
        customers = ["category", "customer_id"]
        affected = materialize(facts.unionByName(facts_before).join(touched, "order_id", "left_semi").select(*customers).distinct())
        before, after = (summary(f.join(affected, customers, "left_semi"), f.count()) for f in (facts_before, facts))
        fresh = _merged(stored, before, after)
    fresh = materialize(fresh)
    changed = fresh if stored is None else fresh.exceptAll(stored.select(*SUMMARY_COLUMNS)).unionByName(stored.select(*SUMMARY_COLUMNS).exceptAll(fresh))
    periods = [r[0] for r in changed.select("period_end").distinct().collect()]
    table.replace(fresh.where(F.col("period_end").isin(*periods)), None, periods)

    # progress: everything before the cut-off is applied; the latest arrival times seen are kept too
    newest_line = new_lines.agg(F.max("loaded_at").cast("timestamp_ntz")).first()[0]
    newest_version = new_versions.agg(F.max("updated_at").cast("timestamp_ntz")).first()[0]
    last_loaded = max((t for t in (newest_line, completed.get("last_loaded_at")) if t is not None), default=None)
    last_updated = max((t for t in (newest_version, completed.get("last_updated_at")) if t is not None), default=None)
    done = spark.createDataFrame(
        [(until, until, last_loaded, last_updated, {name: warehouse.version(name) for name in TABLES}, built_for)],
        "lines_before timestamp_ntz, headers_before timestamp_ntz, last_loaded_at timestamp_ntz, last_updated_at timestamp_ntz, versions map<string,bigint>, built_for string",
    )
    warehouse.replace(done, PROGRESS)
    for name in (*TABLES, PROGRESS):
        warehouse.drop_superseded(name)
    out = table.read()
    return out.select(*SUMMARY_COLUMNS) if out is not None else spark.createDataFrame([], SUMMARY_SCHEMA)
