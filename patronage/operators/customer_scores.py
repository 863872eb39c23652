"""Scores of single customers: recency, frequency and value, and how likely they buy again."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.functions.calendar import CURRENT, PRIOR, month_end
from patronage.functions.ordering import with_total_before
from patronage.schema import WIDE_MONEY
from patronage.sources.store import materialize

#: Recency, frequency and value scores run from 1 to this.
SCORES = 5


def _thresholds(customers: DataFrame, value: str, total: int) -> list:
    """The least value of each score above 1; None where no customer reaches it."""
    counts = with_total_before(customers.groupBy(value).agg(F.count("*").alias("n")), "n", [value], name="lower")
    least = [F.min(F.when(F.col("lower") * SCORES >= k * total, F.col(value))) for k in range(1, SCORES)]
    return list(counts.agg(*least).first())


def score_customer_file(facts: DataFrame, until: dt.date = CURRENT) -> DataFrame:
    """Every customer with their last order, number of orders and demand up to ``until``, each scored.

    A score is 1 plus the whole part of five times the share of customers with a lower value, so
    equal values score alike and as many customers as possible fall into each fifth. Customers
    are ranked by counting how many have each value: no task ever sorts them all.
    """
    orders = facts.where(F.col("order_date") <= F.lit(until)).groupBy("order_id", "customer_id", "order_date").agg(F.sum("demand").alias("demand"))
    customers = materialize(
        orders.groupBy("customer_id").agg(F.max("order_date").alias("last_order_date"), F.count("*").alias("orders"), F.sum("demand").cast(WIDE_MONEY).alias("demand"))
    )
    total = customers.count()

    def score(value: str) -> Column:
        reached = [(F.col(value) >= F.lit(t)).cast("int") for t in _thresholds(customers, value, total) if t is not None]
        return sum(reached, F.lit(1)).cast("int")

    return customers.select(
        "customer_id", "last_order_date", "orders", "demand",
        score("last_order_date").alias("recency_score"), score("orders").alias("frequency_score"), score("demand").alias("value_score"),
    )


def _year_before(period_end: dt.date) -> dt.date:
    return month_end(period_end.year - 1, period_end.month)


def _buyers(facts: DataFrame, period_end: dt.date) -> DataFrame:
    """The buyers of the year to ``period_end`` per category, by what was known of them then."""
    end, year, before = (F.lit(p) for p in (period_end, _year_before(period_end), _year_before(_year_before(period_end))))
    day = F.col("order_date")
    count = lambda when: F.count_if(when).cast("double")
    known = facts.where(day <= end)
    history = known.groupBy("category", "customer_id").agg(
        count(day > year).alias("orders"), count((day > before) & (day <= year)).alias("orders_before"), count(day <= before).alias("orders_earlier"),
        F.date_diff(end, F.max(day)).cast("double").alias("since_last"), F.date_diff(end, F.min(day)).cast("double").alias("since_first"),
        F.sum(F.when(day > year, F.col("demand"))).cast("double").alias("demand"),
    )
    elsewhere = known.where(day > year).groupBy("customer_id").agg(F.count("*").cast("double").alias("everywhere"))
    return history.where("orders > 0").join(elsewhere, "customer_id")


def _bought_after(facts: DataFrame, period_end: dt.date) -> DataFrame:
    """Category and customer of every purchase in the year after ``period_end``."""
    day = F.col("order_date")
    next_end = month_end(period_end.year + 1, period_end.month)
    return facts.where((day > F.lit(period_end)) & (day <= F.lit(next_end))).select("category", "customer_id", F.lit(True).alias("bought")).distinct()


def _labelled(buyers: DataFrame, bought: DataFrame) -> DataFrame:
    return buyers.join(bought, ["category", "customer_id"], "left").withColumn("bought", F.coalesce("bought", F.lit(False)))


FEATURES = {
    "orders": F.log1p, "orders_before": F.log1p, "orders_earlier": F.log1p, "since_last": F.log1p, "since_first": F.log1p,
    "demand": lambda c: F.log1p(F.greatest(c, F.lit(0.0))), "everywhere": F.log1p, "usual": lambda c: c,
}


def _scored(facts: DataFrame, period_end: dt.date) -> DataFrame:
    """The probability that each buyer of the year buys again in the next, as seen at its end.

    Learnt from the buyers of the year before, whose next year is the one just over. ``usual`` is
    the share of them who bought again in the category.
    """
    known = facts.where(F.col("order_date") <= F.lit(period_end))
    earlier = _year_before(period_end)
    past = materialize(_labelled(_buyers(known, earlier), _bought_after(known, earlier)))
    usual = past.groupBy("category").agg(F.avg(F.col("bought").cast("double")).alias("usual"))
    overall = past.agg(F.avg(F.col("bought").cast("double"))).first()[0]
    now = _buyers(known, period_end)
    if overall is None:  # nobody to learn from
        return now.select("category", "customer_id", F.lit(0.5).alias("score"))

    def with_features(buyers: DataFrame) -> DataFrame:
        joined = buyers.join(usual, "category", "left").withColumn("usual", F.coalesce("usual", F.lit(overall)))
        return joined.withColumns({name: change(F.col(name)) for name, change in FEATURES.items()})

    rows = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(with_features(past))
    model = LogisticRegression(labelCol="label", regParam=1e-3).fit(rows.select("features", F.col("bought").cast("double").alias("label")))
    # a handful of weights: the scores need no model object and stay plain expressions
    odds = sum((F.col(name) * float(weight) for name, weight in zip(FEATURES, model.coefficients)), F.lit(float(model.intercept)))
    return with_features(now).select("category", "customer_id", (1 / (1 + F.exp(-odds))).alias("score"))


def predict_next_year_buyers(facts: DataFrame, past: dt.date = PRIOR, current: dt.date = CURRENT) -> DataFrame:
    """How likely each buyer of a rolling year buys again in the category within the next year.

    For ``past``, ``bought_next_year`` tells who did; for ``current`` it is NULL. Each period's scores
    use nothing that happened after it, so the past ones show how good the current ones are.
    """
    facts = materialize(facts.where("order_date is not null").select("category", "customer_id", "order_date", "demand"))
    told = _labelled(_scored(facts, past), _bought_after(facts, past)).withColumn("period_end", F.lit(past))
    open_year = _scored(facts, current).withColumns({"period_end": F.lit(current), "bought": F.lit(None).cast("boolean")})
    return told.unionByName(open_year).select("category", "period_end", "customer_id", "score", F.col("bought").alias("bought_next_year"))
