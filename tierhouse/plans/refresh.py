"""The whole batch run, layer by layer, and the jobs that inspect a run.

`refresh` fills the bronze tables, cleans them into silver, and builds gold from silver. Every table
switches to its new version only when complete, the gold tables together, and a run restarted with the
same run id skips what it already published. So a stopped run that is started again ends with the same
tables as an uninterrupted one.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierhouse.operators import same_multiset
from tierhouse.plans.bronze import load_bronze, load_bronze_tables, read_lines
from tierhouse.plans.gold import Star
from tierhouse.plans.params import DEFAULT_AS_OF, run_times
from tierhouse.plans.silver import TABLES as SILVER_TABLES
from tierhouse.plans.silver import load_silver, read_bronze_tables
from tierhouse.schemas import BRONZE
from tierhouse.session import new_run_id, shared_folder
from tierhouse.sinks import Warehouse

GOLD_TABLES = ["dim_customers", "dim_products", "fact_sales"]


def refresh(
    spark: SparkSession,
    source: DataFrame | Mapping[str, DataFrame],
    warehouse: Warehouse,
    run_id: str,
    as_of: dt.date | None = None,
    run_ts: dt.datetime | None = None,
    sql_names: bool = False,
) -> DataFrame:
    """Run bronze, silver and gold, each from the layer before; one row per written table with its rows.

    `source` is a table of extract lines (source_file, line_no, line), or the six raw tables by name. The
    run's date is today and silver rows carry the present time, unless `as_of` and `run_ts` say otherwise
    (`as_of` alone stamps its midnight). Give both again to restart a run. With `sql_names`, SQL users of
    the session's catalog read the new star as `gold.<table>`.
    """
    as_of, run_ts = run_times(as_of, run_ts)
    if isinstance(source, Mapping):
        load_bronze_tables(source, warehouse, run_id)
    else:
        load_bronze(spark, source, warehouse, run_id)
    bronze = {table: warehouse.read("bronze", table, run_id) for table in BRONZE}
    load_silver(spark, bronze, warehouse, run_id, as_of, run_ts)
    load_gold(Star(spark, None, as_of, warehouse, run_id, run_ts=run_ts, bronze=bronze), sql_names)
    written = [("bronze", t) for t in BRONZE] + [("silver", t) for t in SILVER_TABLES] + [("gold", t) for t in GOLD_TABLES]
    return spark.createDataFrame(
        [(layer, t, warehouse.rows(layer, t, run_id)) for layer, t in written],
        "layer string, table_name string, rows bigint",
    )


def load_gold(star: Star, sql_names: bool = False) -> None:
    """Write the three gold tables of a run, audit each, and then publish them as one unit.

    Surrogate keys are numbered anew in each run, so readers must never join the fact of one run to the
    dimensions of another. If the load stops before the end, all of them stay with the earlier star. With
    `sql_names`, SQL users read the new star as `gold.<table>`.
    """
    warehouse, run_id = star.warehouse, star.run_id
    with warehouse.audited(run_id, "gold") as layer:
        for name in GOLD_TABLES:
            with warehouse.audited(run_id, "gold", name) as load:
                getattr(star, name)()
                load.rows = star.rows(name)
        layer.rows = sum(map(star.rows, GOLD_TABLES))
        star.publish(*GOLD_TABLES)
        if sql_names:
            warehouse.name_in_sql("gold", GOLD_TABLES)


def published_star(warehouse: Warehouse) -> dict[str, DataFrame]:
    """The newest star, all three tables from one run."""
    return {name: warehouse.read("gold", name) for name in GOLD_TABLES}


def connected_rows(star: Mapping[str, DataFrame]) -> DataFrame:
    """Per gold table its rows (rows_written), and those that are connected (connected_rows).

    A fact row is connected if both of its keys are found in the dimensions, a dimension row if a fact row
    holds its key. The fact is read once: its lines are counted per pair of keys before anything is joined.
    """
    pairs = star["fact_sales"].groupBy("customer_key", "product_key").agg(F.count(F.lit(1)).alias("lines"))
    parts = []
    for name, key in (("dim_customers", "customer_key"), ("dim_products", "product_key")):
        keys = star[name].select(key, F.lit(True).alias(f"{key}_found"))
        pairs = pairs.join(keys, key, "left")
        used = pairs.where(F.col(f"{key}_found")).select(key).distinct()
        parts.append((name, star[name].agg(F.count(F.lit(1)).alias("rows_written")), used.agg(F.count(F.lit(1)).alias("connected_rows"))))
    both = F.col("customer_key_found") & F.col("product_key_found")
    fact = pairs.agg(
        F.coalesce(F.sum("lines"), F.lit(0)).alias("rows_written"),
        F.coalesce(F.sum(F.when(both, F.col("lines"))), F.lit(0)).alias("connected_rows"))
    out = fact.select(F.lit("fact_sales").alias("table_name"), "*")
    for name, rows, connected in parts:
        out = out.unionByName(rows.join(F.broadcast(connected)).select(F.lit(name).alias("table_name"), "*"))
    return out


def load_gold_job(spark: SparkSession, folder: str) -> DataFrame:
    """Job: clean the tables of a folder, publish the star built from them, and count what is connected in it."""
    warehouse = _fresh(spark)
    star = Star(spark, folder, DEFAULT_AS_OF, warehouse, materialize_silver=True)
    load_gold(star)
    behind = dict(zip(GOLD_TABLES, ["crm_cust_info", "crm_prd_info", "crm_sales_details"]))
    read = spark.createDataFrame([(t, star.silver_table(s).count()) for t, s in behind.items()], "table_name string, rows_read bigint")
    return read.join(connected_rows(published_star(warehouse)), "table_name")


def _fresh(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, f"{shared_folder(spark)}/tierhouse-{new_run_id()}", new=True)


def warehouse_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Job: refresh a new warehouse from the raw tables of a folder, then from its extract lines; rows of each."""
    warehouse, out = _fresh(spark), []
    for number, source in enumerate([read_bronze_tables(spark, folder), read_lines(spark, folder)], start=1):
        rows = refresh(spark, source, warehouse, new_run_id(), DEFAULT_AS_OF)
        out.append(rows.select(F.lit(number).alias("refresh"), "*"))
    return out[0].unionByName(out[1])


def load_audit_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Job: after the bronze and silver loads, the audit's rows per table and per layer."""
    wh, run_id = _fresh(spark), new_run_id()
    load_bronze(spark, read_lines(spark, folder), wh, run_id)
    load_silver(spark, read_bronze_tables(spark, folder), wh, run_id, DEFAULT_AS_OF)
    return wh.audit().where(F.col("run_id") == run_id).select("layer", "table_name", "rows", "status")


def full_refresh_idempotent(spark: SparkSession, folder: str) -> DataFrame:
    """Job: run the bronze and silver loads twice; compare each table of the two runs as multisets.

    The row counts are those that each run published with its tables.
    """
    wh = _fresh(spark)
    first, second = new_run_id(), new_run_id()
    snapshots: dict[str, dict[tuple[str, str], tuple[DataFrame, int]]] = {}
    for run_id in (first, second):
        load_bronze(spark, read_lines(spark, folder), wh, run_id)
        load_silver(spark, read_bronze_tables(spark, folder), wh, run_id, DEFAULT_AS_OF)
        snapshots[run_id] = {
            (layer, t): (wh.read(layer, t), wh.rows(layer, t))
            for layer, tables in (("bronze", list(BRONZE)), ("silver", SILVER_TABLES))
            for t in tables
        }
    rows = []
    for (layer, t), (a, rows_first) in snapshots[first].items():
        b, rows_second = snapshots[second][(layer, t)]
        cols = [c for c in a.columns if c != "dwh_create_date"]
        rows.append((layer, t, rows_first, rows_second, same_multiset(a.select(cols), b.select(cols))))
    return spark.createDataFrame(rows, "layer string, table_name string, rows_first bigint, rows_second bigint, same boolean")


def table_schemas(spark: SparkSession, folder: str) -> DataFrame:
    """Job: after one full run, the columns of every written table with position and Spark type."""
    wh, run_id = _fresh(spark), new_run_id()
    refresh(spark, read_lines(spark, folder), wh, run_id, DEFAULT_AS_OF)
    rows = []
    for layer, tables in (("bronze", list(BRONZE)), ("silver", SILVER_TABLES), ("gold", GOLD_TABLES)):
        for t in tables:
            for i, field in enumerate(wh.read(layer, t).schema, start=1):
                rows.append((layer, t, field.name, i, field.dataType.simpleString()))
    return spark.createDataFrame(rows, "layer string, table_name string, column_name string, position int, data_type string")
