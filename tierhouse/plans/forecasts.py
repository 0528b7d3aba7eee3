"""What comes next: demand per product, and which customers buy again.

Both look ahead half a year from a cutoff. They learn from what was known half a year before it, where the
outcome is known by the cutoff. Nothing dated from the cutoff on has an influence.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierhouse.plans.params import DEFAULT_AS_OF, run_stamp
from tierhouse.plans.silver import clean_customers, clean_sales
from tierhouse.session import new_run_id, shared_folder
from tierhouse.sinks import Warehouse
from tierhouse.sources import read_bronze

AHEAD_MONTHS = 6
DEFAULT_CUTOFF = dt.date(2025, 7, 1)
# Months after which a month's sales count half. The one that would have done best half a year ago is taken.
HALF_LIVES = (3, 6, 12, 24, 48)


def _dated(sales: DataFrame) -> DataFrame:
    return sales.where(F.col("sls_order_dt").isNotNull())


def demand_forecast(sales: DataFrame, cutoff: dt.date) -> DataFrame:
    """Units of each product in the half year before `cutoff` (the first day of a month), after it, and expected.

    Takes silver sales lines. The forecast is the product's mean monthly quantity since its first sale, recent
    months weighing more, for six months. A product first sold within the last half year has no earlier forecast
    to learn from, but gets one itself.
    """
    month = F.months_between(F.trunc("sls_order_dt", "month"), F.lit(cutoff)).cast("int")
    monthly = (
        _dated(sales).groupBy(F.col("sls_prd_key").alias("product_number"), month.alias("month"))
        .agg(F.sum(F.coalesce("sls_quantity", F.lit(0))).alias("units"))
    )
    units = lambda first, end: F.coalesce(F.sum(F.when((F.col("month") >= first) & (F.col("month") < end), F.col("units"))), F.lit(0))

    def weighted(half_life: int, end: int) -> Column:
        """Weighted units before month `end`, scaled to the months ahead; weights add up since the first sale."""
        fade = 0.5 ** (1 / half_life)
        sold = F.sum(F.when(F.col("month") < end, F.col("units") * F.pow(F.lit(fade), F.lit(end - 1) - F.col("month"))).otherwise(0.0))
        weights = (1 - F.pow(F.lit(fade), F.lit(end) - F.min("month"))) / (1 - fade)
        return F.when(F.min("month") < end, F.greatest(sold / weights * AHEAD_MONTHS, F.lit(0.0)))

    products = monthly.groupBy("product_number").agg(
        F.min("month").alias("first"), units(-AHEAD_MONTHS, 0).alias("previous_quantity"), units(0, AHEAD_MONTHS).alias("actual_quantity"),
        *[weighted(h, 0).alias(f"next_{h}") for h in HALF_LIVES], *[weighted(h, -AHEAD_MONTHS).alias(f"past_{h}") for h in HALF_LIVES],
    ).where(F.col("first") < 0)
    errors = products.agg(*[F.sum(F.abs(F.col(f"past_{h}") - F.col("previous_quantity"))).alias(str(h)) for h in HALF_LIVES]).first()
    best = min(HALF_LIVES, key=lambda h: (errors[str(h)] is None, errors[str(h)] or 0.0))
    return products.select("product_number", "previous_quantity", "actual_quantity", F.col(f"next_{best}").alias("forecast_quantity"))


FEATURES = ["orders", "recent_orders", "since_last", "since_first"]


def _customers_at(sales: DataFrame, cutoff: Column) -> DataFrame:
    """Per customer with a line before `cutoff`: what is known by then, and whether they buy in the half year after."""
    day, end = F.col("sls_order_dt"), F.add_months(cutoff, AHEAD_MONTHS)
    before, recent = day < cutoff, (day < cutoff) & (day >= F.add_months(cutoff, -12))
    return (
        sales.groupBy(F.col("sls_cust_id").alias("customer_id"))
        .agg(
            F.count_distinct(F.when(before, F.col("sls_ord_num"))).alias("past_orders"),
            F.count_distinct(F.when(recent, F.col("sls_ord_num"))).alias("recent"),
            F.max(F.when(before, day)).alias("last"), F.min(day).alias("first"),
            F.bool_or((day >= cutoff) & (day < end)).alias("bought_later"),
        )
        .where(F.col("last").isNotNull())
        .select(
            "customer_id", "past_orders", "bought_later", F.log1p("past_orders").alias("orders"), F.log1p("recent").alias("recent_orders"),
            F.log1p(F.date_diff(cutoff, "last")).alias("since_last"), F.log1p(F.date_diff(cutoff, "first")).alias("since_first"))
    )


def repeat_customers(sales: DataFrame, customers: DataFrame, cutoff: dt.date) -> DataFrame:
    """The probability that each customer buys again within half a year of `cutoff`, and whether they did.

    Takes silver tables. A logistic regression learns from the state half a year earlier how orders, their
    number in the last year, and the time since the last and the first one tell who buys again. Where all or none
    did, or nobody was a customer yet, everybody gets that share, moved a little toward one half.
    """
    known = customers.select(F.col("cst_id").alias("sls_cust_id"))
    lines = _dated(sales).join(known, "sls_cust_id", "left_semi")
    features = VectorAssembler(inputCols=FEATURES, outputCol="features")
    at = F.lit(cutoff)
    learned = _customers_at(lines.where(F.col("sls_order_dt") < at), F.add_months(at, -AHEAD_MONTHS))
    # Fitting reads it several times.
    learned = features.transform(learned.withColumn("label", F.col("bought_later").cast("double"))).persist()
    n, bought = learned.agg(F.count(F.lit(1)), F.count_if("bought_later")).first()
    now = _customers_at(lines, at)
    if 0 < bought < n:
        model = LogisticRegression(maxIter=50, regParam=1e-4).fit(learned)
        # As an expression, since tasks can't take a fitted model along once its session has observed a write.
        margin = sum((F.col(c) * float(w) for c, w in zip(FEATURES, model.coefficients)), F.lit(float(model.intercept)))
        now = now.withColumn("chance", 1 / (1 + F.exp(-margin)))
    else:
        now = now.withColumn("chance", F.lit((bought + 1) / (n + 2)))
    learned.unpersist()
    return now.select("customer_id", "past_orders", "bought_later", F.col("chance").alias("probability"))


def report_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Job: units of every product in the next half year, written as a table."""
    sales = clean_sales(read_bronze(spark, folder, "crm_sales_details"), run_stamp(DEFAULT_AS_OF))
    warehouse = Warehouse(spark, f"{shared_folder(spark)}/tierhouse-{new_run_id()}", new=True)
    warehouse.publish(demand_forecast(sales, DEFAULT_CUTOFF), "gold", "report_demand_forecast", new_run_id())
    return warehouse.read("gold", "report_demand_forecast")


def predict_repeat_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Job: the probability that each customer buys again."""
    stamp = run_stamp(DEFAULT_AS_OF)
    sales = clean_sales(read_bronze(spark, folder, "crm_sales_details"), stamp)
    return repeat_customers(sales, clean_customers(read_bronze(spark, folder, "crm_cust_info"), stamp), DEFAULT_CUTOFF)
