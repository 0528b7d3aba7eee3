"""Sales reports on the flat sales table.

All reports aggregate the flat table with partial (map-side) aggregation, so a hot month, product or
customer is combined inside each map task before the shuffle. Distinct counts use Spark's rewrite for
several distinct aggregates, which also deduplicates map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tierhouse.plans.gold import Star
from tierhouse.plans.params import DEFAULT_AS_OF


def _sum(c: str) -> F.Column:
    return F.sum(c).cast("bigint").alias(c)


def sales_monthly(flat: DataFrame) -> DataFrame:
    """Per order month (NULL dates form one group): orders, lines, quantity, sales, customers."""
    return (
        flat.groupBy(F.trunc("order_date", "month").alias("order_month"))
        .agg(
            F.count_distinct("order_number").alias("orders"),
            F.count(F.lit(1)).alias("lines"),
            _sum("quantity"),
            _sum("sales_amount"),
            F.count_distinct("customer_id").alias("customers"),
        )
    )


def customers_report(flat: DataFrame) -> DataFrame:
    """Per customer with sales: orders, lines, sales, quantity, first and last order date.

    customer_number depends on customer_id alone (both come from one clean customer row), so it is a
    grouping column rather than a string aggregate, which keeps the aggregation hash-based.
    """
    return (
        flat.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", "customer_number")
        .agg(
            F.count_distinct("order_number").alias("orders"),
            F.count(F.lit(1)).alias("lines"),
            _sum("sales_amount"),
            _sum("quantity"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
        )
    )


def products_report(flat: DataFrame, products: DataFrame) -> DataFrame:
    """Per product with sales: orders, customers, quantity, sales and average selling price.

    `flat` needs the product_key of the dimension `products`. Counting distinct orders and customers keeps a row
    of each in memory, so lines are grouped by that short key, and names come last. Dimension rows that agree in
    all names have the same lines, and thus the same orders and customers.
    """
    names = ["product_id", "product_number", "product_name", "category"]
    per_key = (
        flat.where(F.col("product_id").isNotNull())
        .groupBy("product_key")
        .agg(
            F.count_distinct("order_number").alias("orders"),
            F.count_distinct("customer_id").alias("customers"),
            _sum("quantity"),
            _sum("sales_amount"),
        )
    )
    agg = per_key.join(products.select("product_key", *names), "product_key").groupBy(*names).agg(
        F.max("orders").alias("orders"), F.max("customers").alias("customers"), _sum("quantity"), _sum("sales_amount"))
    price = F.when(F.col("quantity") != 0, F.col("sales_amount").cast("double") / F.col("quantity"))
    return agg.withColumn("avg_selling_price", price)


def category_country(flat: DataFrame) -> DataFrame:
    """Per (category, country) pair present: lines, orders, quantity, sales."""
    return flat.groupBy("category", "country").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("order_number").alias("orders"),
        _sum("quantity"),
        _sum("sales_amount"),
    )


def _report(spark: SparkSession, folder: str, name: str, build) -> DataFrame:
    star = Star(spark, folder, DEFAULT_AS_OF)
    return _write_report(star, name, build(star.flat_plan()))


def _write_report(star: Star, name: str, df: DataFrame) -> DataFrame:
    star.warehouse.publish(df, "gold", name, star.run_id)
    return star.warehouse.read("gold", name)


def report_sales_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Job: monthly sales trend over the flat sales table, written as a table."""
    return _report(spark, folder, "report_sales_monthly", sales_monthly)


def report_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Job: customer behaviour over the flat sales table, written as a table."""
    return _report(spark, folder, "report_customers", customers_report)


def report_products(spark: SparkSession, folder: str) -> DataFrame:
    """Job: product performance over the flat sales table, written as a table."""
    star = Star(spark, folder, DEFAULT_AS_OF)
    return _write_report(star, "report_products", products_report(star.flat_plan(("product_key",)), star.dim_products()))


def report_category_country(spark: SparkSession, folder: str) -> DataFrame:
    """Job: sales by product category and customer country, written as a table."""
    return _report(spark, folder, "report_category_country", category_country)


# Customers spending more than this over their whole history count as VIP (when long-standing).
VIP_SALES = 5000
# Months between first and last order from which a customer counts as long-standing.
LONG_STANDING_MONTHS = 12


def _month_number(c: F.Column) -> F.Column:
    return F.year(c) * 12 + F.month(c)


def category_monthly(flat: DataFrame) -> DataFrame:
    """Per (order month, category): lines, orders, quantity, sales. NULL month or category is a group."""
    return flat.groupBy(F.trunc("order_date", "month").alias("order_month"), "category").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("order_number").alias("orders"),
        _sum("quantity"),
        _sum("sales_amount"),
    )


def customer_segments(flat: DataFrame) -> DataFrame:
    """Per customer with sales: history span in calendar months, orders, sales and a segment.

    lifespan_months counts month boundaries between the first and last order date (2024-01-31 to
    2024-02-01 is 1). Segment: 'VIP' when lifespan_months >= 12 and sales above 5000, 'Regular' when
    lifespan_months >= 12 otherwise, 'New' when shorter or without dated orders.
    """
    per_customer = customers_report(flat)
    lifespan = (_month_number(F.col("last_order_date")) - _month_number(F.col("first_order_date"))).alias("lifespan_months")
    out = per_customer.select(
        "customer_id", "customer_number", "first_order_date", "last_order_date", lifespan, "orders", "sales_amount")
    long_standing = F.coalesce(F.col("lifespan_months") >= LONG_STANDING_MONTHS, F.lit(False))
    segment = (
        F.when(long_standing & F.coalesce(F.col("sales_amount") > VIP_SALES, F.lit(False)), F.lit("VIP"))
        .when(long_standing, F.lit("Regular"))
        .otherwise(F.lit("New"))
    )
    return out.withColumn("segment", segment)


def report_category_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Job: sales trend per product category and order month, written as a table."""
    return _report(spark, folder, "report_category_monthly", category_monthly)


def report_customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Job: customers segmented by history span and spending, written as a table."""
    return _report(spark, folder, "report_customer_segments", customer_segments)


# Products kept per category by the ranking report (more when tied at the last place).
TOP_PRODUCTS = 5


def product_ranking(flat: DataFrame, top: int = TOP_PRODUCTS) -> DataFrame:
    """Per category (NULL category is a group): the products with the highest sales, ties kept.

    sales_rank is the rank by sales within the category (tied products share it, the next rank skips),
    and every product ranked `top` or better is kept, so ties at the last place keep all of them;
    products whose sales are all NULL rank last. The filter on the rank lets Spark limit each map
    task to its own top products per category before the shuffle by category, so a category holding
    most products sends only a few rows per task.
    """
    per_product = (
        flat.where(F.col("product_id").isNotNull())
        .groupBy("product_id", "product_number", "product_name", "category")
        .agg(_sum("sales_amount"), _sum("quantity"), F.count_distinct("order_number").alias("orders"))
    )
    by_sales = Window.partitionBy("category").orderBy(F.col("sales_amount").desc_nulls_last())
    return (
        per_product.withColumn("sales_rank", F.rank().over(by_sales))
        .where(F.col("sales_rank") <= top)
        .select("category", "sales_rank", "product_id", "product_number", "product_name",
                "sales_amount", "quantity", "orders")
    )


def report_product_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Job: top products by sales per category, ties kept, written as a table."""
    return _report(spark, folder, "report_product_ranking", product_ranking)
