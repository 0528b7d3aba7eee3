"""Silver layer: cleaned and standardised copies of the six bronze tables.

Each `clean_*` function maps one bronze DataFrame to its silver DataFrame and adds the run's load
stamp `dwh_create_date`. Only customers (latest row per id) and products (version end dates) shuffle;
the other four are single map stages.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping
from functools import reduce
from itertools import chain

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tierhouse.functions import (
    beyond_range,
    category_id,
    decode_erp_gender,
    decode_gender,
    decode_marital_status,
    decode_product_line,
    decode_yyyymmdd,
    is_nondate_yyyymmdd,
    product_number,
    remove_dashes_after,
    repair_price,
    repair_sales,
    standardize_country,
    strip_prefix_once,
    trim_spaces,
)
from tierhouse.operators import close_versions, latest_per_key
from tierhouse.plans.params import DEFAULT_AS_OF, run_stamp, run_times
from tierhouse.schemas import BRONZE, SILVER
from tierhouse.session import new_run_id, shared_folder
from tierhouse.sinks import Version, Warehouse
from tierhouse.sources import read_bronze

TABLES = list(SILVER)
SALES_DATES = ["sls_order_dt", "sls_ship_dt", "sls_due_dt"]


def _stamp(run_ts: dt.datetime):
    return F.lit(run_ts).cast("timestamp").alias("dwh_create_date")


def latest_customers(bronze: DataFrame) -> DataFrame:
    """One raw row per non-NULL cst_id: the latest cst_create_date (NULL lowest), ties broken by the
    greatest (cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr), NULL lowest."""
    order = [F.col("cst_create_date").desc_nulls_last()] + [
        F.col(c).desc_nulls_last() for c in ["cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr"]
    ]
    return latest_per_key(bronze.where(F.col("cst_id").isNotNull()), ["cst_id"], order)


def clean_customers(bronze: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Latest record per customer, names trimmed, marital status and gender decoded."""
    return latest_customers(bronze).select(
        "cst_id",
        "cst_key",
        trim_spaces(F.col("cst_firstname")).alias("cst_firstname"),
        trim_spaces(F.col("cst_lastname")).alias("cst_lastname"),
        decode_marital_status(F.col("cst_marital_status")).alias("cst_marital_status"),
        decode_gender(F.col("cst_gndr")).alias("cst_gndr"),
        "cst_create_date",
        _stamp(run_ts),
    )


def product_versions(bronze: DataFrame) -> DataFrame:
    """Raw products with `prd_end_dt` replaced by the day before the next version's start.

    Versions are grouped by the raw (unsplit) key, so two raw keys sharing a product number stay apart;
    equal starts are ordered by prd_id.
    """
    return close_versions(bronze, "prd_key", "prd_start_dt", "prd_end_dt", tiebreak=["prd_id"])


def clean_products(bronze: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Split the raw key into category id and product number, default cost, decode line, close versions."""
    return product_versions(bronze).select(
        "prd_id",
        category_id(F.col("prd_key")).alias("cat_id"),
        product_number(F.col("prd_key")).alias("prd_key"),
        "prd_nm",
        F.coalesce(F.col("prd_cost"), F.lit(0)).alias("prd_cost"),
        decode_product_line(F.col("prd_line")).alias("prd_line"),
        "prd_start_dt",
        "prd_end_dt",
        _stamp(run_ts),
    )


def clean_sales(bronze: DataFrame, run_ts: dt.datetime, keep: tuple[str, ...] = ()) -> DataFrame:
    """Decode the three integer dates and repair sales amount and price from the raw values.

    Further columns of `bronze` named in `keep` stay as they are.
    """
    s, q, p = F.col("sls_sales"), F.col("sls_quantity"), F.col("sls_price")
    return bronze.select(
        "sls_ord_num",
        "sls_prd_key",
        "sls_cust_id",
        *[decode_yyyymmdd(F.col(c)).alias(c) for c in SALES_DATES],
        repair_sales(s, q, p).alias("sls_sales"),
        "sls_quantity",
        repair_price(s, q, p).alias("sls_price"),
        _stamp(run_ts),
        *keep,
    )


def clean_erp_customers(bronze: DataFrame, as_of: dt.date, run_ts: dt.datetime) -> DataFrame:
    """Strip the NAS prefix once, NULL birth dates after `as_of`, decode gender."""
    return bronze.select(
        strip_prefix_once(F.col("cid")).alias("cid"),
        F.when(~(F.col("bdate") > F.lit(as_of)), F.col("bdate")).alias("bdate"),
        decode_erp_gender(F.col("gen")).alias("gen"),
        _stamp(run_ts),
    )


def clean_erp_locations(bronze: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Remove dashes from AW- customer numbers and standardise country names."""
    return bronze.select(
        remove_dashes_after(F.col("cid")).alias("cid"),
        standardize_country(F.col("cntry")).alias("cntry"),
        _stamp(run_ts),
    )


def copy_categories(bronze: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Categories unchanged, plus the load stamp."""
    return bronze.select("id", "cat", "subcat", "maintenance", _stamp(run_ts))


def build_silver(
    bronze: Mapping[str, DataFrame], as_of: dt.date, run_ts: dt.datetime
) -> dict[str, DataFrame]:
    """All six silver DataFrames from the six bronze ones."""
    return {
        "crm_cust_info": clean_customers(bronze["crm_cust_info"], run_ts),
        "crm_prd_info": clean_products(bronze["crm_prd_info"], run_ts),
        "crm_sales_details": clean_sales(bronze["crm_sales_details"], run_ts),
        "erp_cust_az12": clean_erp_customers(bronze["erp_cust_az12"], as_of, run_ts),
        "erp_loc_a101": clean_erp_locations(bronze["erp_loc_a101"], run_ts),
        "erp_px_cat_g1v2": copy_categories(bronze["erp_px_cat_g1v2"], run_ts),
    }


def nondate_cells(bronze_sales: DataFrame) -> DataFrame:
    """Per date column, cells that look like yyyymmdd but are no calendar date (they decode to NULL).

    One pass over the sales table; exactly three rows, zeros included.
    """
    counts = bronze_sales.agg(
        *[F.count_if(is_nondate_yyyymmdd(F.col(c))).alias(c) for c in SALES_DATES]
    )
    stacked = ", ".join(f"'{c}', `{c}`" for c in SALES_DATES)
    return counts.selectExpr(f"stack({len(SALES_DATES)}, {stacked}) as (column_name, cells)")


def write_sales(warehouse: Warehouse, bronze_sales: DataFrame, run_id: str, run_ts: dt.datetime) -> list[Version]:
    """Write the clean sales lines and what the load has to say about them, to be published together.

    `silver._nondate_cells` holds the counts of `nondate_cells`. `silver._oversized_sales` lists the raw lines
    whose repaired amount or price doesn't fit and is NULL. The tasks that write the clean lines also count both,
    so the raw lines are read once, and once more only if there are oversized ones.
    """
    counted = Observation()
    too_big = beyond_range(F.col("sls_sales"), F.col("sls_quantity"), F.col("sls_price"))
    counts = [F.count_if(is_nondate_yyyymmdd(F.col(c))).alias(c) for c in SALES_DATES]
    clean = clean_sales(bronze_sales.observe(counted, *counts, F.count_if(too_big).alias("oversized")), run_ts)
    versions = [warehouse.write(clean, "silver", "crm_sales_details", run_id, SILVER["crm_sales_details"])]
    cells = warehouse.spark.createDataFrame([(c, int(counted.get[c])) for c in SALES_DATES], "column_name string, cells bigint")
    versions.append(warehouse.write(cells, "silver", "_nondate_cells", run_id))
    oversized = bronze_sales.where(too_big) if counted.get["oversized"] else warehouse.spark.createDataFrame([], bronze_sales.schema)
    versions.append(warehouse.write(oversized, "silver", "_oversized_sales", run_id))
    return versions


class FailedChecks(ValueError):
    """Clean tables stay unpublished because of these checks, given with their numbers of violations."""

    def __init__(self, violations: dict[str, int]):
        super().__init__(", ".join(f"{name}: {n}" for name, n in sorted(violations.items())))
        self.violations = violations


def load_silver(
    spark: SparkSession,
    bronze: Mapping[str, DataFrame],
    warehouse: Warehouse,
    run_id: str,
    as_of: dt.date | None = None,
    run_ts: dt.datetime | None = None,
    strict: bool = False,
    check: Callable[[dict[str, DataFrame]], DataFrame] | None = None,
) -> DataFrame:
    """Build and publish the six silver tables; audit each table and the layer.

    Birth dates after `as_of` (today, if not given) become NULL. Sales dates that look like yyyymmdd but
    are no calendar date become NULL and are counted in `silver._nondate_cells`. With `strict=True` such a
    date fails the load instead (before any table is written). Sales lines whose amount doesn't fit its column
    keep their row with a NULL amount and are listed in `silver._oversized_sales`.

    `check` is given the six tables when they are written but not published, and returns (check_name,
    violations). If there is a violation, no table is published and FailedChecks names the checks. Otherwise
    all tables are published at once.

    Returns one row per table: table_name, rows_read, rows_written. The bronze rows are counted when this result
    is read, so a caller that doesn't need it reads no table for it. Tables this run already published
    (a restart) are not written again. On failure a 'failed' audit row is recorded and the error
    re-raised; the tables of earlier runs stay readable.
    """
    as_of, stamp = run_times(as_of, run_ts)
    sales, rows_written = bronze["crm_sales_details"], {}
    with warehouse.audited(run_id, "silver") as layer:
        if strict:
            with warehouse.audited(run_id, "silver", "_nondate_cells") as load:
                bad = nondate_cells(sales).where(F.col("cells") > 0).collect()
                if bad:
                    raise ValueError(f"sales dates that are no calendar date: {[tuple(r) for r in bad]}")
                load.rows = len(SALES_DATES)
        silver, unpublished = build_silver(bronze, as_of, stamp), {}
        for name in TABLES:
            with warehouse.audited(run_id, "silver", name) as load:
                if warehouse.is_committed("silver", name, run_id):
                    load.rows = warehouse.rows("silver", name, run_id)
                else:
                    if name == "crm_sales_details":
                        versions = write_sales(warehouse, sales, run_id, stamp)
                    else:
                        versions = [warehouse.write(silver[name], "silver", name, run_id, SILVER[name])]
                    load.rows = versions[0].rows
                    if check is None:
                        warehouse.publish_together(versions)
                    else:
                        unpublished[name] = versions
                rows_written[name] = load.rows
        if unpublished:
            written = {t: warehouse.open(unpublished[t][0]) if t in unpublished else warehouse.read("silver", t, run_id) for t in TABLES}
            failed = {r["check_name"]: r["violations"] for r in check(written).where("violations > 0").collect()}
            if failed:
                raise FailedChecks(failed)
            warehouse.publish_together(chain.from_iterable(unpublished.values()))
        layer.rows = sum(rows_written.values())
    counts = [
        bronze[name].agg(F.count(F.lit(1)).alias("rows_read"))
        .select(F.lit(name).alias("table_name"), "rows_read", F.lit(rows).cast("bigint").alias("rows_written"))
        for name, rows in rows_written.items()
    ]
    return reduce(DataFrame.unionByName, counts)


def read_bronze_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The six bronze tables of a data folder."""
    return {name: read_bronze(spark, folder, name) for name in BRONZE}


def _publish_one(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    wh = Warehouse(spark, f"{shared_folder(spark)}/tierhouse-{new_run_id()}", new=True)
    run_id = new_run_id()
    wh.publish(df, "silver", name, run_id, SILVER[name])
    return wh.read("silver", name)


def silver_crm_cust_info(spark: SparkSession, folder: str) -> DataFrame:
    """Job: clean CRM customers of `folder` and publish the silver table."""
    as_of = DEFAULT_AS_OF
    return _publish_one(spark, "crm_cust_info", clean_customers(read_bronze(spark, folder, "crm_cust_info"), run_stamp(as_of)))


def silver_crm_prd_info(spark: SparkSession, folder: str) -> DataFrame:
    """Job: clean CRM product versions of `folder` and publish the silver table."""
    return _publish_one(spark, "crm_prd_info", clean_products(read_bronze(spark, folder, "crm_prd_info"), run_stamp(DEFAULT_AS_OF)))


def silver_crm_sales_details(spark: SparkSession, folder: str) -> DataFrame:
    """Job: clean CRM sales lines of `folder` and publish the silver table, with counts of dates that are none."""
    wh = Warehouse(spark, f"{shared_folder(spark)}/tierhouse-{new_run_id()}", new=True)
    wh.publish_together(write_sales(wh, read_bronze(spark, folder, "crm_sales_details"), new_run_id(), run_stamp(DEFAULT_AS_OF)))
    return wh.read("silver", "crm_sales_details")


def silver_erp_cust_az12(spark: SparkSession, folder: str) -> DataFrame:
    """Job: clean ERP birth data of `folder` and publish the silver table."""
    as_of = DEFAULT_AS_OF
    return _publish_one(spark, "erp_cust_az12", clean_erp_customers(read_bronze(spark, folder, "erp_cust_az12"), as_of, run_stamp(as_of)))


def silver_erp_loc_a101(spark: SparkSession, folder: str) -> DataFrame:
    """Job: clean ERP locations of `folder` and publish the silver table."""
    return _publish_one(spark, "erp_loc_a101", clean_erp_locations(read_bronze(spark, folder, "erp_loc_a101"), run_stamp(DEFAULT_AS_OF)))


def silver_erp_px_cat_g1v2(spark: SparkSession, folder: str) -> DataFrame:
    """Job: copy ERP categories of `folder` and publish the silver table."""
    return _publish_one(spark, "erp_px_cat_g1v2", copy_categories(read_bronze(spark, folder, "erp_px_cat_g1v2"), run_stamp(DEFAULT_AS_OF)))


def load_silver_job(spark: SparkSession, folder: str) -> DataFrame:
    """Job: the whole cleansing load of `folder` into a fresh warehouse; rows read and written per table."""
    wh = Warehouse(spark, f"{shared_folder(spark)}/tierhouse-{new_run_id()}", new=True)
    return load_silver(spark, read_bronze_tables(spark, folder), wh, new_run_id(), DEFAULT_AS_OF)


def silver_load_stamp(spark: SparkSession, folder: str) -> DataFrame:
    """Job: after one silver load, the number of distinct load stamps per table and the stamp itself."""
    wh = Warehouse(spark, f"{shared_folder(spark)}/tierhouse-{new_run_id()}", new=True)
    load_silver(spark, read_bronze_tables(spark, folder), wh, new_run_id(), DEFAULT_AS_OF)
    parts = [
        wh.read("silver", name).agg(
            F.lit(name).alias("table_name"),
            F.count_distinct(F.coalesce(F.col("dwh_create_date").cast("string"), F.lit("<null>"))).cast("bigint").alias("stamps"),
            F.max("dwh_create_date").alias("stamp"),
        )
        for name in TABLES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
