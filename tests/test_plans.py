"""Physical plan shapes that matter for large inputs."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.conftest import data_dir
from tierhouse.operators import assign_positions
from tierhouse.plans import reports
from tierhouse.plans.gold import Star
from tierhouse.plans.params import DEFAULT_AS_OF, run_stamp
from tierhouse.plans.quality import latest_ties, orphan_sales_customer, raw_sales_violations
from tierhouse.plans.sales_analysis import product_margin
from tierhouse.plans.silver import clean_customers, read_bronze_tables
from tierhouse.schemas import SILVER


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_latest_customer_is_limited_before_the_shuffle(spark):
    bronze = read_bronze_tables(spark, data_dir("sf0.001"))
    plan = _plan(clean_customers(bronze["crm_cust_info"], run_stamp(DEFAULT_AS_OF)))
    assert "WindowGroupLimit" in plan and "Partial" in plan and "Final" in plan
    assert "PushedFilters: [IsNotNull(cst_id)]" in plan


def test_reports_aggregate_by_hash_and_prune_columns(spark):
    star = Star(spark, data_dir("sf0.001"))
    plan = _plan(reports.customers_report(star.flat_plan()))
    assert "HashAggregate" in plan and "SortAggregate" not in plan
    assert "product_name" not in plan


def test_positions_use_range_partitions_not_one_task(spark):
    df = spark.range(1000).select((F.col("id") % 37).alias("a"), F.col("id").alias("b"))
    plan = _plan(assign_positions(df, [F.col("a"), F.col("b")], "pos", partitions=8))
    assert "BroadcastExchange" in plan
    assert "SinglePartition" not in plan.split("BroadcastExchange")[0]


def test_product_ranking_limits_each_task_before_the_shuffle(spark):
    star = Star(spark, data_dir("sf0.001"))
    plan = _plan(reports.product_ranking(star.flat_plan()))
    assert "WindowGroupLimit" in plan and "Partial" in plan and "Final" in plan


def test_margin_sums_lines_per_day_before_it_looks_for_versions(spark):
    sales, products = (spark.createDataFrame([], SILVER[t]) for t in ("crm_sales_details", "crm_prd_info"))
    plan = product_margin(sales, products, products.select("prd_id", "prd_key").toDF("prd_id", "raw_key"))._jdf.queryExecution().analyzed().toString()
    assert plan.index("Join LeftOuter") < plan.index("Aggregate [sls_prd_key")


def test_product_names_are_added_after_counting(spark):
    star = Star(spark, data_dir("sf0.001"), DEFAULT_AS_OF)
    plan = reports.products_report(star.flat_plan(("product_key",)), star.dim_products())._jdf.queryExecution().optimizedPlan().toString()
    expand = next(line for line in plan.splitlines() if "Expand" in line)
    assert "product_key" in expand and "product_name" not in expand


def test_checks_read_their_table_once(spark):
    bronze = read_bronze_tables(spark, data_dir("sf0.001"))
    customers = spark.createDataFrame([(1,)], "cst_id bigint")
    for found in (latest_ties(bronze["crm_cust_info"]), orphan_sales_customer(bronze["crm_sales_details"], customers, counted=True)):
        assert _plan(found).split("Initial Plan")[0].count("FileScan parquet") == 1


def test_only_faulty_sales_lines_are_taken_apart(spark):
    plan = raw_sales_violations(read_bronze_tables(spark, data_dir("sf0.001"))["crm_sales_details"])._jdf.queryExecution().optimizedPlan().toString()
    assert "Filter" in plan.split("Generate")[1]
