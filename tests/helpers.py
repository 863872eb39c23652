"""Builders for small input tables and a brute-force segment summary to check against."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from patronage.schema import ORDER_FACT_SCHEMA, SUMMARY_COLUMNS


def facts_df(spark, rows):
    """Order facts from (category, order_id, customer_id, order_date, demand, units) tuples;
    is_first is derived as the earliest (order_date, order_id) per (category, customer)."""
    first = {}
    for cat, oid, cust, day, demand, units in rows:
        key = (cat, cust)
        if key not in first or (day, oid) < first[key]:
            first[key] = (day, oid)
    out = [
        (cat, oid, cust, day, Decimal(str(demand)).quantize(Decimal("0.01")), units, 1, first[(cat, cust)] == (day, oid))
        for cat, oid, cust, day, demand, units in rows
    ]
    return spark.createDataFrame(out, ORDER_FACT_SCHEMA)


def month_age(period_end: dt.date, day: dt.date) -> int:
    return (period_end.year * 12 + period_end.month) - (day.year * 12 + day.month)


def brute_force_summary(rows, period_ends, edges=(51, 151, 251)):
    """The segment summary computed row by row in plain Python, one rule per segment."""
    hist = {}
    for cat, oid, cust, day, demand, units in rows:
        hist.setdefault((cat, cust.rstrip(" ") if isinstance(cust, str) else cust), []).append((day, Decimal(str(demand)), units))
    segments = [
        ("0 - 12 Month", lambda L, Fi, n: L <= 11, 11, "year"),
        ("13+ Month", lambda L, Fi, n: L >= 12, None, "all"),
        ("0 - 1 Month", lambda L, Fi, n: L == 0, 0, "year"),
        ("0 - 3 Month", lambda L, Fi, n: L <= 2, 2, "year"),
        ("4 - 6 Month", lambda L, Fi, n: 3 <= L <= 5, 5, "year"),
        ("7 - 9 Month", lambda L, Fi, n: 6 <= L <= 8, 8, "year"),
        ("10 - 12 Month", lambda L, Fi, n: 9 <= L <= 11, 11, "year"),
        ("37+ Month", lambda L, Fi, n: L >= 36, None, "all"),
        ("1 - 2 Year Inactive", lambda L, Fi, n: 12 <= L <= 23, 23, "none"),
        ("Current Year Acquisition", lambda L, Fi, n: Fi <= 11, 11, "all"),
        ("0-1 Month Acquisition", lambda L, Fi, n: Fi == 0, 0, "all"),
        ("0-3 Month Acquisition", lambda L, Fi, n: Fi <= 2, 2, "all"),
        ("0-6 Month Acquisition", lambda L, Fi, n: Fi <= 5, 5, "all"),
        ("13 - 36 Month", lambda L, Fi, n: 12 <= L <= 35, 35, "all"),
        ("Prior Year New, 1x", lambda L, Fi, n: 12 <= Fi <= 23 and n == 1, 11, "none"),
        ("Prior Year New, 2x+", lambda L, Fi, n: 12 <= Fi <= 23 and n >= 2, 11, "none"),
        ("Prior Year Non New, 1x", lambda L, Fi, n: Fi >= 24 and n == 1, 11, "none"),
        ("Prior Year Non New, 2x+", lambda L, Fi, n: Fi >= 24 and n >= 2, 11, "none"),
    ]
    out = {}
    for p in period_ends:
        y, m = divmod(p.year * 12 + p.month - 11 - 1, 12)
        start = dt.date(y, m + 1, 1)
        for (cat, cust), orders in hist.items():
            aged = [(month_age(p, d), dem, u) for d, dem, u in orders if month_age(p, d) >= 0]
            if not aged:
                continue
            ages = [a for a, _, _ in aged]
            last, first = min(ages), max(ages)
            n = sum(1 for a in ages if a <= 11)
            earlier = [a for a in ages if a >= 12]
            prev = min(earlier) if earlier else None
            for label, member, horizon, acq in segments:
                if not member(last, first, n):
                    continue
                measured = [(dem, u) for a, dem, u in aged if horizon is None or a <= horizon]
                k = len(measured)
                dem = sum(d for d, _ in measured)
                row = out.setdefault(
                    (cat, label, p),
                    dict(category=cat, segment=label, period_start=start, period_end=p, customers=0, single_buyers=0,
                         multi_buyers=0, acquired=0, retained_13_24=0, retained_25_36=0, retained_37_plus=0, orders=0,
                         demand=Decimal("0.00"), units=0, aov_band_1=0, aov_band_2=0, aov_band_3=0, aov_band_4=0),
                )
                row["customers"] += 1
                row["single_buyers"] += k == 1
                row["multi_buyers"] += k >= 2
                row["acquired"] += {"year": first <= 11, "all": True, "none": False}[acq]
                if prev is not None:
                    row["retained_13_24"] += 12 <= prev <= 23
                    row["retained_25_36"] += 24 <= prev <= 35
                    row["retained_37_plus"] += prev >= 36
                row["orders"] += k
                row["demand"] += dem
                row["units"] += sum(u for _, u in measured)
                aov = dem / k
                band = 1 + sum(aov >= e for e in edges)
                row[f"aov_band_{band}"] += 1
    for (cat, label, p), row in out.items():
        if label != "0 - 12 Month":
            row["retained_13_24"] = row["retained_25_36"] = row["retained_37_plus"] = None
    return sorted((tuple(r[c] for c in SUMMARY_COLUMNS) for r in out.values()), key=lambda t: (t[0], t[1], t[3]))


def collected(df, columns=SUMMARY_COLUMNS):
    rows = [tuple(r[c] for c in columns) for r in df.collect()]
    return sorted(rows, key=lambda t: tuple("" if v is None else str(v) for v in t))


def half_away(x: Decimal, digits: int) -> float:
    return float(x.quantize(Decimal(1).scaleb(-digits), rounding=ROUND_HALF_UP))
