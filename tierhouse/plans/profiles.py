"""Reviews of single cleaning rules over the raw tables.

Each job shows one rule on the distinct raw values it meets (with counts) or on every row, so a data
owner can check the mapping before or after a load. All are single aggregations or window steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierhouse.functions import (
    amounts_consistent,
    decode_gender,
    decode_marital_status,
    decode_product_line,
    decode_yyyymmdd,
    master_gender,
    remove_dashes_after,
    repair_price,
    repair_sales,
    standardize_country,
    strip_prefix_once,
)
from tierhouse.operators import current_versions, left_lookup
from tierhouse.plans.gold import Star
from tierhouse.plans.params import DEFAULT_AS_OF, run_stamp
from tierhouse.plans.silver import SALES_DATES, clean_products, latest_customers, product_versions
from tierhouse.operators.versions import next_start
from tierhouse.sources import read_bronze


def _rows() -> F.Column:
    return F.count(F.lit(1)).alias("rows")


def country_pairs(loc: DataFrame) -> DataFrame:
    """Distinct (raw country, mapped country) pairs."""
    return loc.select("cntry", standardize_country(F.col("cntry")).alias("mapped")).distinct()


def country_counts(loc: DataFrame) -> DataFrame:
    """Distinct raw country values with their standard spelling and counts."""
    return loc.groupBy("cntry").agg(_rows()).select(
        "cntry", standardize_country(F.col("cntry")).alias("country"), "rows")


def customer_codes(cust: DataFrame) -> DataFrame:
    """Distinct marital status and gender codes with their labels and counts."""
    def one(column: str, decode) -> DataFrame:
        return cust.groupBy(F.col(column).alias("code")).agg(_rows()).select(
            F.lit(column).alias("column_name"), "code", decode(F.col("code")).alias("label"), "rows")
    return one("cst_marital_status", decode_marital_status).unionByName(one("cst_gndr", decode_gender))


def product_lines(prd: DataFrame) -> DataFrame:
    """Distinct raw product line codes with their names and counts."""
    return prd.groupBy("prd_line").agg(_rows()).select(
        "prd_line", decode_product_line(F.col("prd_line")).alias("line_name"), "rows")


def sales_date_values(sales: DataFrame) -> DataFrame:
    """Distinct raw yyyymmdd values over the three date columns, decoded, with cell counts."""
    cells = F.explode(F.array(*[F.col(c) for c in SALES_DATES]))
    return (
        sales.select(cells.alias("raw")).groupBy("raw").agg(_rows())
        .select("raw", decode_yyyymmdd(F.col("raw")).alias("decoded"), "rows")
    )


def amount_repairs(sales: DataFrame) -> DataFrame:
    """Distinct raw (sales, quantity, price) triples with the repaired values and counts."""
    s, q, p = F.col("sls_sales"), F.col("sls_quantity"), F.col("sls_price")
    grouped = sales.groupBy("sls_sales", "sls_quantity", "sls_price").agg(_rows())
    new_s, new_p = repair_sales(s, q, p), repair_price(s, q, p)
    return grouped.select(
        "sls_sales", "sls_quantity", "sls_price",
        new_s.alias("new_sales"), new_p.alias("new_price"),
        amounts_consistent(new_s, q, new_p).alias("consistent"),
        "rows",
    )


def erp_cid_pairs(az: DataFrame) -> DataFrame:
    """Distinct ERP customer ids with their CRM customer number."""
    return az.select("cid").distinct().select("cid", strip_prefix_once(F.col("cid")).alias("clean_cid"))


def location_cid_pairs(loc: DataFrame) -> DataFrame:
    """Distinct ERP location ids with their CRM customer number."""
    return loc.select("cid").distinct().select("cid", remove_dashes_after(F.col("cid")).alias("clean_cid"))


def gender_pairs(silver_cust: DataFrame, silver_az: DataFrame) -> DataFrame:
    """Distinct (CRM gender, ERP gender) pairs of the customer join, with the chosen gender and counts."""
    erp = silver_az.select(F.col("cid").alias("_cid"), F.col("gen").alias("erp_gender"))
    joined = left_lookup(silver_cust.select("cst_key", F.col("cst_gndr").alias("crm_gender")), erp, "cst_key", "_cid")
    return joined.groupBy("crm_gender", "erp_gender").agg(_rows()).select(
        "crm_gender", "erp_gender", master_gender(F.col("crm_gender"), F.col("erp_gender")).alias("gender"), "rows")


def country_mapping_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Job: distinct raw country values with the standard country each maps to."""
    return country_pairs(read_bronze(spark, folder, "erp_loc_a101"))


def country_standardize(spark: SparkSession, folder: str) -> DataFrame:
    """Job: raw country values with their standard spelling and counts."""
    return country_counts(read_bronze(spark, folder, "erp_loc_a101"))


def customer_code_standardize(spark: SparkSession, folder: str) -> DataFrame:
    """Job: CRM marital status and gender codes with labels and counts."""
    return customer_codes(read_bronze(spark, folder, "crm_cust_info"))


def product_line_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Job: product line codes with names and counts."""
    return product_lines(read_bronze(spark, folder, "crm_prd_info"))


def decode_sales_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Job: raw sales date values with their decoded dates and counts."""
    return sales_date_values(read_bronze(spark, folder, "crm_sales_details"))


def sales_amount_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Job: raw amount triples with repaired sales and price, consistency flag and counts."""
    return amount_repairs(read_bronze(spark, folder, "crm_sales_details"))


def erp_cid_strip_prefix(spark: SparkSession, folder: str) -> DataFrame:
    """Job: ERP customer ids mapped to CRM customer numbers."""
    return erp_cid_pairs(read_bronze(spark, folder, "erp_cust_az12"))


def location_cid_normalize(spark: SparkSession, folder: str) -> DataFrame:
    """Job: ERP location ids mapped to CRM customer numbers."""
    return location_cid_pairs(read_bronze(spark, folder, "erp_loc_a101"))


def gender_master_coalesce(spark: SparkSession, folder: str) -> DataFrame:
    """Job: the customer gender choice per (CRM, ERP) gender pair, over the clean tables."""
    star = Star(spark, folder, DEFAULT_AS_OF)
    return gender_pairs(star.silver_table("crm_cust_info"), star.silver_table("erp_cust_az12"))


def dedupe_latest_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Job: the latest raw record per customer id, ties broken by the greatest remaining columns."""
    return latest_customers(read_bronze(spark, folder, "crm_cust_info"))


def prd_version_end_date(spark: SparkSession, folder: str) -> DataFrame:
    """Job: each raw product version with the end date derived from the next version's start."""
    prd = read_bronze(spark, folder, "crm_prd_info")
    return product_versions(prd).select("prd_id", "prd_key", "prd_start_dt", "prd_end_dt")


def prd_version_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Job: raw product versions with the next start date the cleansing load will use."""
    prd = read_bronze(spark, folder, "crm_prd_info")
    return prd.select(
        "prd_id", "prd_key", "prd_start_dt", "prd_end_dt",
        next_start("prd_key", "prd_start_dt", ["prd_id"]).alias("next_start_dt"))


def current_product_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Job: the current version of every raw product key."""
    prd = clean_products(read_bronze(spark, folder, "crm_prd_info"), run_stamp(DEFAULT_AS_OF))
    return current_versions(prd, "prd_end_dt").select("prd_id", "cat_id", "prd_key", "prd_start_dt")
