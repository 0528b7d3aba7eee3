"""Sales reports that need more than the flat sales table: cohorts, margins, market baskets and reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierhouse.plans.gold import customers_unkeyed, products_unkeyed
from tierhouse.plans.params import DEFAULT_AS_OF, run_stamp
from tierhouse.plans.silver import build_silver, clean_customers, clean_products, clean_sales, read_bronze, read_bronze_tables
from tierhouse.session import new_run_id, shared_folder
from tierhouse.sinks import Warehouse


def customer_cohorts(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Per month of first purchase and months since: customers who buy again, their orders and sales.

    Takes silver tables. Lines without an order date or of an unknown customer are left out.
    """
    known = customers.select(F.col("cst_id").alias("sls_cust_id"))
    lines = sales.where(F.col("sls_order_dt").isNotNull()).join(known, "sls_cust_id", "left_semi")
    first = lines.groupBy("sls_cust_id").agg(F.trunc(F.min("sls_order_dt"), "month").alias("cohort_month"))
    sizes = first.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_customers"))
    months = F.months_between(F.trunc("sls_order_dt", "month"), "cohort_month").cast("int")
    return (
        lines.join(first, "sls_cust_id").groupBy("cohort_month", months.alias("months_since"))
        .agg(F.count_distinct("sls_cust_id").alias("customers"), F.count_distinct("sls_ord_num").alias("orders"),
             F.sum("sls_sales").alias("sales_amount"))
        .join(sizes, "cohort_month")
        .select("cohort_month", "months_since", "cohort_customers", "customers", "orders", "sales_amount",
                (F.col("customers") / F.col("cohort_customers")).alias("retention"))
    )


def product_margin(sales: DataFrame, products: DataFrame, raw_keys: DataFrame) -> DataFrame:
    """Sales, cost and margin per product version, each line costed with the version valid on its order date.

    Takes silver tables and (prd_id, raw_key). Among versions of a raw key with equal start the greatest
    prd_id is valid. Lines without a valid version form one row with NULL product, cost and margin. Lines are
    summed per product and day before they look for their version, so a best-seller takes few rows there.
    """
    starts = Window.partitionBy("raw_key").orderBy("start_date")
    versions = (
        products.join(raw_keys, "prd_id").groupBy("raw_key", F.col("prd_start_dt").alias("start_date"))
        .agg(F.max_by(F.struct("prd_id", "prd_key", "prd_cost"), "prd_id").alias("v"))
        .withColumn("next_start", F.lead("start_date").over(starts))
        .select(F.col("v.prd_id").alias("product_id"), F.col("v.prd_key").alias("product_number"), "start_date",
                F.col("v.prd_cost").alias("unit_cost"), "next_start")
    )
    daily = sales.groupBy("sls_prd_key", "sls_order_dt").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("sls_quantity").alias("quantity"), F.sum("sls_sales").alias("sales_amount"))
    day = F.col("sls_order_dt")
    valid = (F.col("sls_prd_key") == F.col("product_number")) & (day >= F.col("start_date")) & (
        F.col("next_start").isNull() | (day < F.col("next_start")))
    return (
        daily.join(versions, valid, "left").groupBy("product_id", "product_number", "start_date", "unit_cost")
        .agg(F.sum("lines").alias("lines"), F.sum("quantity").alias("quantity"), F.sum("sales_amount").alias("sales_amount"),
             F.sum(F.col("quantity") * F.col("unit_cost")).alias("cost_amount"))
        .withColumn("margin", F.col("sales_amount") - F.col("cost_amount"))
    )


def products_together(sales: DataFrame) -> DataFrame:
    """Pairs of products that share an order, with how much more often than by chance they do (lift)."""
    baskets = sales.select("sls_ord_num", F.col("sls_prd_key").alias("product")).distinct()
    orders = baskets.groupBy("product").agg(F.count(F.lit(1)).alias("orders"))
    total = baskets.agg(F.count_distinct("sls_ord_num").alias("total"))
    a, b = (baskets.withColumnRenamed("product", f"product_{x}") for x in "ab")
    n_a, n_b = (orders.select(F.col("product").alias(f"product_{x}"), F.col("orders").alias(f"orders_{x}")) for x in "ab")
    return (
        a.join(b, "sls_ord_num").where(F.col("product_a") < F.col("product_b"))
        .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together"))
        .join(n_a, "product_a").join(n_b, "product_b").join(F.broadcast(total))
        .select("product_a", "product_b", "orders_together", "orders_a", "orders_b",
                (F.col("orders_together").cast("double") * F.col("total") / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift"))
    )


def sales_reconciliation(bronze_sales: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue per order month in every layer, and what changes it on the way.

    `customers` and `products` hold the rows of the gold dimensions, with or without surrogate keys. A sales line
    is in the fact once per pair of rows that match it, so it is enough to count the matches per key: the lines
    are read once and never multiplied.
    """
    raw = F.coalesce("sls_sales", F.lit(0)).cast("long")
    lines = clean_sales(bronze_sales.withColumn("raw", raw), run_stamp(DEFAULT_AS_OF), keep=("raw",))
    for side, dimension, key, sales_key in (("c", customers, "customer_id", "sls_cust_id"), ("p", products, "product_number", "sls_prd_key")):
        matches = dimension.groupBy(F.col(key).alias(sales_key)).agg(F.count(F.lit(1)).alias(side))
        lines = lines.join(matches, sales_key, "left")
    amount = F.coalesce(F.col("sls_sales"), F.lit(0)).cast("long")
    times = F.coalesce("c", F.lit(1)) * F.coalesce("p", F.lit(1))
    unassigned = F.when(F.col("c").isNull() | F.col("p").isNull(), amount * times).otherwise(0)
    return (
        lines.groupBy(F.trunc("sls_order_dt", "month").alias("order_month"))
        .agg(F.count(F.lit(1)).alias("source_lines"), F.sum(times).alias("gold_lines"), F.sum("raw").alias("source_amount"),
             F.sum(amount).alias("silver_amount"), F.sum(amount * times).alias("gold_amount"), F.sum(unassigned).alias("unassigned_amount"))
        .select("order_month", "source_lines", "gold_lines", "source_amount", "silver_amount", "gold_amount",
                (F.col("silver_amount") - F.col("source_amount")).alias("repaired_amount"),
                (F.col("gold_amount") - F.col("silver_amount")).alias("fanout_amount"), "unassigned_amount")
    )


def _written(spark: SparkSession, name: str, report: DataFrame) -> DataFrame:
    warehouse = Warehouse(spark, f"{shared_folder(spark)}/tierhouse-{new_run_id()}", new=True)
    warehouse.publish(report, "gold", name, new_run_id())
    return warehouse.read("gold", name)


def report_customer_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Job: how many customers of a first-purchase month buy again in later months, written as a table."""
    stamp = run_stamp(DEFAULT_AS_OF)
    sales = clean_sales(read_bronze(spark, folder, "crm_sales_details"), stamp)
    customers = clean_customers(read_bronze(spark, folder, "crm_cust_info"), stamp)
    return _written(spark, "report_customer_cohorts", customer_cohorts(sales, customers))


def report_product_margin(spark: SparkSession, folder: str) -> DataFrame:
    """Job: profit per product version, written as a table."""
    stamp, bronze = run_stamp(DEFAULT_AS_OF), read_bronze(spark, folder, "crm_prd_info")
    sales = clean_sales(read_bronze(spark, folder, "crm_sales_details"), stamp)
    raw_keys = bronze.select("prd_id", F.col("prd_key").alias("raw_key"))
    return _written(spark, "report_product_margin", product_margin(sales, clean_products(bronze, stamp), raw_keys))


def report_products_together(spark: SparkSession, folder: str) -> DataFrame:
    """Job: products bought in the same order, written as a table."""
    return _written(spark, "report_products_together", products_together(read_bronze(spark, folder, "crm_sales_details")))


def report_sales_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Job: revenue per month from the raw sales lines to the fact, written as a table."""
    bronze = read_bronze_tables(spark, folder)
    silver = build_silver(bronze, DEFAULT_AS_OF, run_stamp(DEFAULT_AS_OF))
    customers = customers_unkeyed(silver["crm_cust_info"], silver["erp_cust_az12"], silver["erp_loc_a101"])
    products = products_unkeyed(silver["crm_prd_info"], silver["erp_px_cat_g1v2"])
    return _written(spark, "report_sales_reconciliation", sales_reconciliation(bronze["crm_sales_details"], customers, products))
