"""Column layouts and the fixed vocabulary of the rolling-year segment summary.

The summary is unique on (category, segment, period_end). Its columns follow the legacy
report header, renamed to snake_case; ``REPORT_HEADER`` lists the header fields in their
delivered order and ``SUMMARY_COLUMNS`` gives the column each one becomes.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Segment labels exactly as they appear in the delivered reports.
ACTIVE = "0 - 12 Month"
LAPSED = "13+ Month"
LONG_LAPSED = "37+ Month"
NEW = "Current Year Acquisition"

# The customer file: active buyers plus everyone lapsed.
FILE_SEGMENTS = (ACTIVE, LAPSED)
# Segments of the revenue mix by tenure.
MIX_SEGMENTS = (ACTIVE, LAPSED, LONG_LAPSED)
# Acquisition cohorts, widest first.
ACQUISITION_SEGMENTS = (
    "Current Year Acquisition",
    "0-6 Month Acquisition",
    "0-3 Month Acquisition",
    "0-1 Month Acquisition",
)

# Header fields of a delivered segment report, in file order.
REPORT_HEADER = (
    "ProductCategory",
    "CustomerSegment",
    "RollingYearBeginDate",
    "RollingYearEndDate",
    "CustomerCount",
    "1xBuyerCount",
    "2xBuyerCount",
    "Acquired",
    "Retained_from_13-24_mo",
    "Retained_from_25-36_mo",
    "Retained_from_37_mo",
    "OrderCount",
    "TotalDemand",
    "TotalUnits",
    "AOV_0_50",
    "AOV_51_150",
    "AOV_151_250",
    "AOV_251_PLUS",
)

MONEY = T.DecimalType(18, 2)
WIDE_MONEY = T.DecimalType(28, 2)

SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("category", T.StringType(), False),
        T.StructField("segment", T.StringType(), False),
        T.StructField("period_start", T.DateType(), False),
        T.StructField("period_end", T.DateType(), False),
        T.StructField("customers", T.LongType(), False),
        T.StructField("single_buyers", T.LongType(), False),
        T.StructField("multi_buyers", T.LongType(), False),
        T.StructField("acquired", T.LongType(), False),
        T.StructField("retained_13_24", T.LongType(), True),
        T.StructField("retained_25_36", T.LongType(), True),
        T.StructField("retained_37_plus", T.LongType(), True),
        T.StructField("orders", T.LongType(), False),
        T.StructField("demand", MONEY, False),
        T.StructField("units", T.LongType(), False),
        T.StructField("aov_band_1", T.LongType(), False),
        T.StructField("aov_band_2", T.LongType(), False),
        T.StructField("aov_band_3", T.LongType(), False),
        T.StructField("aov_band_4", T.LongType(), False),
    ]
)
SUMMARY_COLUMNS = tuple(f.name for f in SUMMARY_SCHEMA.fields)
SUMMARY_KEY = ("category", "segment", "period_end")

COUNT_COLUMNS = (
    "customers",
    "single_buyers",
    "multi_buyers",
    "acquired",
    "retained_13_24",
    "retained_25_36",
    "retained_37_plus",
    "orders",
    "units",
    "aov_band_1",
    "aov_band_2",
    "aov_band_3",
    "aov_band_4",
)
RETAINED_COLUMNS = ("retained_13_24", "retained_25_36", "retained_37_plus")

ORDER_FACT_SCHEMA = T.StructType(
    [
        T.StructField("category", T.StringType(), False),
        T.StructField("order_id", T.LongType(), False),
        T.StructField("customer_id", T.StringType(), False),
        T.StructField("order_date", T.DateType(), False),
        T.StructField("demand", MONEY, False),
        T.StructField("units", T.LongType(), False),
        T.StructField("lines", T.LongType(), False),
        T.StructField("is_first", T.BooleanType(), False),
    ]
)
ORDER_FACT_COLUMNS = tuple(f.name for f in ORDER_FACT_SCHEMA.fields)

# Average-order-value band edges of the delivered reports: [0, 51), [51, 151), [151, 251), [251, up).
REPORT_BAND_EDGES = (51, 151, 251)
# Band edges of the active-buyer rollup statement: [0, 70), [70, 100), [100, 145), [145, up).
ROLLUP_BAND_EDGES = (70, 100, 145)

# What each column means, for people who write SQL against the two views.
SUMMARY_MEANINGS = {
    "category": "Product category, as written in the delivered report",
    "segment": "Group of customers by recency of purchase or by acquisition; groups overlap, so do not add them all up",
    "period_start": "First day of the twelve-month period",
    "period_end": "Last day of the twelve-month period that the row describes",
    "customers": "Customers in the segment",
    "single_buyers": "Customers with exactly one order",
    "multi_buyers": "Customers with two or more orders",
    "acquired": "Customers who bought in the category for the first time",
    "retained_13_24": "Buyers whose previous purchase was 13 to 24 months ago; add the three retained columns to get retention. Only filled for '0 - 12 Month'",
    "retained_25_36": "Buyers whose previous purchase was 25 to 36 months ago; the second of the three retained columns that together give retention",
    "retained_37_plus": "Buyers whose previous purchase was 37 or more months ago; the third of the three retained columns that together give retention",
    "orders": "Orders of the segment's customers",
    "demand": "Revenue in dollars",
    "units": "Units sold",
    "aov_band_1": "Customers whose average order value is 0 to 50 dollars",
    "aov_band_2": "Customers whose average order value is 51 to 150 dollars",
    "aov_band_3": "Customers whose average order value is 151 to 250 dollars",
    "aov_band_4": "Customers whose average order value is 251 dollars or more",
}
ORDER_FACT_MEANINGS = {
    "category": "Product category; an order with several categories has one row for each",
    "order_id": "Order number, unique within a category",
    "customer_id": "Customer number without trailing spaces; orders without a customer are left out",
    "order_date": "Day the order was placed",
    "demand": "Revenue in dollars of the order's lines in the category",
    "units": "Units of the order's lines in the category",
    "lines": "Number of order lines in the category, re-sent copies counted once",
    "is_first": "Whether this is the customer's first order in the category",
}
