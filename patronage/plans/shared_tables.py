"""The rollup over a TPC-H style star schema (lineitem, orders, part).

The product type stands in for the category. Its dates run from 1992 to 1998 with orders into
2001, so rolling years end on 31 July of 1998 to 2001, and its order values run in the tens of
thousands, so the order-value bands are cut at 40,000, 70,000 and 95,000.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.functions.calendar import year_ends
from patronage.functions.numeric import pct
from patronage.operators import rollup, segments
from patronage.operators.metrics import returning_buyers
from patronage.sources import orders
from patronage.sources.tables import Tables

# Rolling years ending 31 July 1998 to 2001, and band edges that suit the schema's prices.
JULY_YEAR_ENDS = tuple(year_ends(7, range(1998, 2002)))
BAND_EDGES = (40_000, 70_000, 95_000)


def shared_order_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return orders.shared_order_facts(t.lineitem, t.orders, t.part)


def _facts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return orders.shared_facts_unflagged(t.lineitem, t.orders, t.part)


def shared_segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.build_summary(_facts(spark, data_dir), JULY_YEAR_ENDS, BAND_EDGES, rows=Tables(spark, data_dir).lineitem.count())


def shared_returning_buyer_share(spark: SparkSession, data_dir: str, period_end: dt.date = JULY_YEAR_ENDS[-1]) -> DataFrame:
    s = rollup.active_buyer_summary(_facts(spark, data_dir), [period_end], BAND_EDGES, rows=Tables(spark, data_dir).lineitem.count())
    return s.select("category", pct(returning_buyers(), F.col("customers")).alias("retention_rate"))
