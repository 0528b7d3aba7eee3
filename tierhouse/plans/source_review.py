"""What is wrong in the source systems: a work list of faulty records, and keys that are only spelled differently."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierhouse.functions import (
    is_nondate_yyyymmdd,
    is_out_of_range_yyyymmdd,
    is_untrimmed,
    over_length,
    remove_dashes_after,
    repair_price,
    repair_sales,
    strip_prefix_once,
)
from tierhouse.operators import assign_positions, rows_not_in
from tierhouse.plans.params import DEFAULT_AS_OF, run_stamp
from tierhouse.plans.quality import MOST_CHARACTERS, UNTRIMMED_WATCH, ordered_late
from tierhouse.plans.silver import SALES_DATES, build_silver, read_bronze_tables
from tierhouse.schemas import BRONZE
from tierhouse.session import new_run_id, shared_folder
from tierhouse.sinks import Warehouse


def _any(conditions: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, [F.coalesce(c, F.lit(False)) for c in conditions])


def _row_checks(table: str, as_of: dt.date) -> dict[str, Column]:
    """The checks that a raw row fails by itself."""
    text = [f.name for f in BRONZE[table] if f.dataType.simpleString() == "string"]
    watched = [column for layer, t, column in UNTRIMMED_WATCH if (layer, t) == ("bronze", table)]
    checks = {"chk_text_length": _any([over_length(F.col(c), MOST_CHARACTERS) for c in text])}
    if watched:
        checks["chk_untrimmed"] = _any([is_untrimmed(F.col(c)) for c in watched])
    if table == "crm_prd_info":
        checks["chk_value_range_cost"] = F.col("prd_cost").isNull() | (F.col("prd_cost") < 0)
        checks["chk_date_order_products"] = F.col("prd_end_dt") < F.col("prd_start_dt")
    if table == "crm_sales_details":
        amounts = [F.col(c) for c in ("sls_sales", "sls_quantity", "sls_price")]
        checks |= {
            "chk_date_order_sales": ordered_late(),
            "chk_invalid_yyyymmdd": _any([is_out_of_range_yyyymmdd(F.col(c)) for c in SALES_DATES]),
            "chk_nondate_yyyymmdd": _any([is_nondate_yyyymmdd(F.col(c)) for c in SALES_DATES]),
            "sales_amount_repair": ~F.equal_null(amounts[0], repair_sales(*amounts)) | ~F.equal_null(amounts[2], repair_price(*amounts)),
        }
    if table == "erp_cust_az12":
        checks["chk_birthdate_range"] = F.col("bdate") > F.lit(as_of)
    return checks


def faults(bronze: Mapping[str, DataFrame], silver: Mapping[str, DataFrame], as_of: dt.date) -> DataFrame:
    """Per table, record (first column as text) and failed check: the number of faulty rows.

    What a row fails by itself is found in one pass per table and counted before it is shuffled. Repeated keys
    are counted per key, and orphans by distinct key, so that a key with many rows is no heavier than others.
    """
    found = []

    def add(table: str, rows: DataFrame, check: Column, count: Column) -> None:
        key = F.col(BRONZE[table].names[0]).cast("string").alias("record_key")
        found.append(rows.groupBy(key, check.alias("check_name")).agg(count.cast("long").alias("rows"))
                     .select(F.lit(table).alias("table_name"), "*"))

    for table, rows in bronze.items():
        failed = F.array_compact(F.array(*[F.when(bad, F.lit(name)) for name, bad in _row_checks(table, as_of).items()]))
        first = BRONZE[table].names[0]
        add(table, rows.select(first, F.explode(failed).alias("_check")), F.col("_check"), F.count(F.lit(1)))
    for table, key, nulls in (("crm_cust_info", "cst_id", True), ("crm_prd_info", "prd_id", False)):
        repeated = bronze[table].groupBy(key).count().where((F.col("count") > 1) | (F.col(key).isNull() & F.lit(nulls)))
        add(table, repeated, F.lit("chk_pk_bronze"), F.sum("count"))

    cleaned = lambda table, clean: bronze[table].withColumn("_key", clean(F.col("cid")))
    for table, rows, key, others, other_key, check in (
        ("crm_sales_details", bronze["crm_sales_details"], "sls_prd_key", silver["crm_prd_info"], "prd_key", "chk_orphan_sales_product"),
        ("crm_sales_details", bronze["crm_sales_details"], "sls_cust_id", silver["crm_cust_info"], "cst_id", "chk_orphan_sales_customer"),
        ("erp_cust_az12", cleaned("erp_cust_az12", strip_prefix_once), "_key", bronze["crm_cust_info"], "cst_key", "chk_orphan_erp_cust"),
        ("erp_loc_a101", cleaned("erp_loc_a101", remove_dashes_after), "_key", bronze["crm_cust_info"], "cst_key", "chk_orphan_erp_loc"),
        ("erp_px_cat_g1v2", bronze["erp_px_cat_g1v2"], "id", silver["crm_prd_info"], "cat_id", "chk_orphan_category"),
    ):
        add(table, rows_not_in(rows, key, others, F.col(other_key)), F.lit(check), F.count(F.lit(1)))
    return reduce(DataFrame.unionByName, found)


def source_faults(spark: SparkSession, folder: str) -> DataFrame:
    """Job: the work list of a folder's faulty records, written so that its files in order are sorted by position."""
    bronze = read_bronze_tables(spark, folder)
    listed = faults(bronze, build_silver(bronze, DEFAULT_AS_OF, run_stamp(DEFAULT_AS_OF)), DEFAULT_AS_OF)
    order = [F.col("table_name"), F.col("record_key").asc_nulls_first(), F.col("check_name")]
    warehouse = Warehouse(spark, f"{shared_folder(spark)}/tierhouse-{new_run_id()}", new=True)
    warehouse.publish(assign_positions(listed, order, "position"), "quality", "source_faults", new_run_id())
    return warehouse.read("quality", "source_faults")


def _spelling(key: str, customer: bool) -> Column:
    """What is left of a key without its spelling: lower-case ASCII letters and digits, no leading NAS for customers."""
    plain = F.lower(F.regexp_replace(key, "[^A-Za-z0-9]", ""))
    return F.nullif(F.regexp_replace(plain, "^(nas)+", "") if customer else plain, F.lit(""))


def key_repairs(silver: Mapping[str, DataFrame]) -> DataFrame:
    """Keys of clean tables that find nothing on the other side, with the keys there that differ in spelling only.

    One row per table and distinct key: its rows, the number of such candidates, and the candidate if there is
    exactly one.
    """
    found = []
    for table, key, other, other_key, customer in (
        ("erp_cust_az12", "cid", "crm_cust_info", "cst_key", True),
        ("erp_loc_a101", "cid", "crm_cust_info", "cst_key", True),
        ("crm_sales_details", "sls_prd_key", "crm_prd_info", "prd_key", False),
        ("crm_prd_info", "cat_id", "erp_px_cat_g1v2", "id", False),
    ):
        there = silver[other].select(F.col(other_key).alias("there")).where(F.col("there").isNotNull()).distinct()
        candidates = (
            there.groupBy(_spelling("there", customer).alias("spelling"))
            .agg(F.count(F.lit(1)).alias("candidates"), F.min("there").alias("only")).where(F.col("spelling").isNotNull())
        )
        lost = (
            silver[table].where(F.col(key).isNotNull()).groupBy(F.col(key).alias("key_value")).agg(F.count(F.lit(1)).alias("rows"))
            .join(there, F.col("key_value") == F.col("there"), "left_anti")
        )
        found.append(
            lost.withColumn("spelling", _spelling("key_value", customer)).join(candidates, "spelling", "left").select(
                F.lit(table).alias("table_name"), "key_value", "rows", F.coalesce("candidates", F.lit(0)).cast("long").alias("candidates"),
                F.when(F.col("candidates") == 1, F.col("only")).alias("suggestion")))
    return reduce(DataFrame.unionByName, found)


def suggest_key_repairs(spark: SparkSession, folder: str) -> DataFrame:
    """Job: keys of a folder's tables that fail to join only because of their spelling."""
    return key_repairs(build_silver(read_bronze_tables(spark, folder), DEFAULT_AS_OF, run_stamp(DEFAULT_AS_OF)))
