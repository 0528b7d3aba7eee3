"""Gold layer: the star schema.

Two dimensions with dense surrogate keys and one sales fact that looks the keys up by natural key.
Dimensions are materialised once per run (their keys are positions in a sort, so recomputing them on
every read would cost a sort each time and could shift under changing input). The flat table joins
each sales line to its dimension rows once, carrying the attributes the reports need.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tierhouse.functions import master_gender
from tierhouse.operators import assign_positions, current_versions, left_lookup
from tierhouse.plans.params import DEFAULT_AS_OF, run_times
from tierhouse.plans.silver import build_silver, read_bronze_tables
from tierhouse.schemas import GOLD, SILVER
from tierhouse.session import new_run_id, shared_folder
from tierhouse.sinks import Version, Warehouse

CUSTOMER_COLUMNS = [f.name for f in GOLD["dim_customers"]][1:]
PRODUCT_COLUMNS = [f.name for f in GOLD["dim_products"]][1:]


def customers_unkeyed(cust: DataFrame, erp_cust: DataFrame, erp_loc: DataFrame) -> DataFrame:
    """Silver customers left-joined to every ERP birth-data and location row with cid = cst_key.

    Matching is exact. A customer with two ERP rows appears twice, one with none once with NULLs.
    """
    birth = erp_cust.select(F.col("cid").alias("_b_cid"), F.col("bdate").alias("_bdate"), F.col("gen").alias("_erp_gen"))
    where = erp_loc.select(F.col("cid").alias("_l_cid"), F.col("cntry").alias("_cntry"))
    joined = left_lookup(left_lookup(cust, birth, "cst_key", "_b_cid"), where, "cst_key", "_l_cid")
    return joined.select(
        F.col("cst_id").alias("customer_id"),
        F.col("cst_key").alias("customer_number"),
        F.col("cst_firstname").alias("first_name"),
        F.col("cst_lastname").alias("last_name"),
        F.col("_cntry").alias("country"),
        master_gender(F.col("cst_gndr"), F.col("_erp_gen")).alias("gender"),
        F.col("cst_marital_status").alias("marital_status"),
        F.col("cst_create_date").alias("create_date"),
        F.col("_bdate").alias("birthdate"),
    )


def dim_customers(cust: DataFrame, erp_cust: DataFrame, erp_loc: DataFrame) -> DataFrame:
    """Customer dimension; customer_key numbers rows 1..N in customer_id order (all columns break ties)."""
    rows = customers_unkeyed(cust, erp_cust, erp_loc)
    order = [F.col(c).asc_nulls_first() for c in CUSTOMER_COLUMNS]
    return assign_positions(rows, order, "customer_key")


def products_unkeyed(prd: DataFrame, cat: DataFrame) -> DataFrame:
    """Current silver product versions left-joined to their category (exact cat_id = id)."""
    cats = cat.select(F.col("id").alias("_cat_id"), "cat", "subcat", "maintenance")
    cur = current_versions(prd, "prd_end_dt")
    return cur.join(cats, cur["cat_id"] == cats["_cat_id"], "left").select(
        F.col("prd_id").alias("product_id"),
        F.col("prd_key").alias("product_number"),
        F.col("prd_nm").alias("product_name"),
        F.col("cat_id").alias("category_id"),
        F.col("cat").alias("category"),
        F.col("subcat").alias("subcategory"),
        F.col("maintenance"),
        F.col("prd_cost").alias("cost"),
        F.col("prd_line").alias("product_line"),
        F.col("prd_start_dt").alias("start_date"),
    )


def dim_products(prd: DataFrame, cat: DataFrame) -> DataFrame:
    """Product dimension; product_key numbers rows 1..N in product_number order, then product_id."""
    rows = products_unkeyed(prd, cat)
    order = [F.col("product_number").asc_nulls_first(), F.col("product_id").asc_nulls_first()]
    return assign_positions(rows, order, "product_key")


def _with_dimension_rows(sales, dim_c, dim_p, c_cols, p_cols) -> DataFrame:
    c = dim_c.select(F.col("customer_id").alias("_c_id"), *c_cols)
    p = dim_p.select(F.col("product_number").alias("_p_num"), *p_cols)
    with_c = left_lookup(sales, c, "sls_cust_id", "_c_id")
    return left_lookup(with_c, p, "sls_prd_key", "_p_num")


def fact_sales(sales: DataFrame, dim_c: DataFrame, dim_p: DataFrame) -> DataFrame:
    """Each silver sales line with the surrogate keys of every matching dimension row (NULL when none)."""
    joined = _with_dimension_rows(sales, dim_c, dim_p, ["customer_key"], ["product_key"])
    return joined.select(
        F.col("sls_ord_num").alias("order_number"),
        "customer_key",
        "product_key",
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_ship_dt").alias("shipping_date"),
        F.col("sls_due_dt").alias("due_date"),
        F.col("sls_sales").alias("sales_amount"),
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_price").alias("price"),
    )


def flat_sales(
    sales: DataFrame, dim_c: DataFrame, dim_p: DataFrame, more: tuple[str, ...] = (), more_product: tuple[str, ...] = ()
) -> DataFrame:
    """Each fact row with its customer and product attributes, and `more` columns of the customer and the product.

    Joining the sales lines to the dimensions by natural key gives the same rows as building the fact
    and joining it back on the (unique) surrogate keys, with one join per dimension instead of two.
    """
    c_cols = ["customer_id", "customer_number", "first_name", "last_name", "country", "gender", *more]
    p_cols = ["product_id", "product_number", "product_name", "category", "subcategory", "product_line", *more_product]
    joined = _with_dimension_rows(sales, dim_c, dim_p, c_cols, p_cols)
    return joined.select(
        F.col("sls_ord_num").alias("order_number"),
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_ship_dt").alias("shipping_date"),
        F.col("sls_due_dt").alias("due_date"),
        F.col("sls_sales").alias("sales_amount"),
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_price").alias("price"),
        *c_cols,
        *p_cols,
    )


class Star:
    """The gold tables of one run, materialised in a warehouse and read back from it.

    Each table is written once, when it is first needed. Readers of the warehouse see none of them before
    `publish`. A run that is started again writes what it had not published anew.

    Silver tables are read from the warehouse when this run has published them (as the full refresh
    does); otherwise they are written first when `materialize_silver` is set (the checks read them
    many times), or used as lazy plans over the bronze tables: `bronze`, or those of `folder`.
    `as_of` and `run_ts` are today and now where neither is given.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None,
        as_of: dt.date | None = None,
        warehouse: Warehouse | None = None,
        run_id: str | None = None,
        materialize_silver: bool = False,
        run_ts: dt.datetime | None = None,
        bronze: Mapping[str, DataFrame] | None = None,
    ):
        self.spark = spark
        self.warehouse = warehouse or Warehouse(spark, f"{shared_folder(spark)}/tierhouse-{new_run_id()}", new=True)
        self.run_id = run_id or new_run_id()
        self.materialize_silver = materialize_silver
        self.silver = build_silver(bronze or read_bronze_tables(spark, folder), *run_times(as_of, run_ts))
        self._cache: dict[str, DataFrame] = {}
        self._unpublished: dict[str, Version] = {}

    def _written(self, key: str, layer: str, name: str, build, schema: StructType) -> DataFrame:
        if key not in self._cache:
            if self.warehouse.is_committed(layer, name, self.run_id):
                self._cache[key] = self.warehouse.read(layer, name, self.run_id)
            else:
                version = self.warehouse.write(build(), layer, name, self.run_id, schema)
                self._unpublished[name] = version
                self._cache[key] = self.warehouse.open(version)
        return self._cache[key]

    def _table(self, name: str, build) -> DataFrame:
        return self._written(name, "gold", name, build, GOLD[name])

    def publish(self, *names: str) -> None:
        """Build these gold tables and let readers see them, all at once."""
        for name in names:
            getattr(self, name)()
        self.warehouse.publish_together([self._unpublished.pop(n) for n in names if n in self._unpublished])

    def rows(self, name: str) -> int:
        """Row count of a gold table that is built."""
        unpublished = self._unpublished.get(name)
        return unpublished.rows if unpublished else self.warehouse.rows("gold", name, self.run_id)

    def silver_table(self, name: str) -> DataFrame:
        """A silver table of this run."""
        key = f"silver.{name}"
        if key not in self._cache:
            if self.materialize_silver or self.warehouse.is_committed("silver", name, self.run_id):
                self._written(key, "silver", name, lambda: self.silver[name], SILVER[name])
            else:
                self._cache[key] = self.silver[name]
        return self._cache[key]

    def dim_customers(self) -> DataFrame:
        return self._table("dim_customers", lambda: dim_customers(
            self.silver_table("crm_cust_info"), self.silver_table("erp_cust_az12"), self.silver_table("erp_loc_a101")))

    def dim_products(self) -> DataFrame:
        return self._table("dim_products", lambda: dim_products(
            self.silver_table("crm_prd_info"), self.silver_table("erp_px_cat_g1v2")))

    def fact_sales(self) -> DataFrame:
        return self._table("fact_sales", lambda: fact_sales(
            self.silver_table("crm_sales_details"), self.dim_customers(), self.dim_products()))

    def flat_plan(self, more_product: tuple[str, ...] = ()) -> DataFrame:
        """The flat sales table as a plan over the materialised dimensions, not written."""
        return flat_sales(self.silver_table("crm_sales_details"), self.dim_customers(), self.dim_products(), more_product=more_product)

    def flat_sales(self) -> DataFrame:
        return self._table("flat_sales", self.flat_plan)


def _published(star: Star, name: str) -> DataFrame:
    star.publish(name)
    return getattr(star, name)()


def gold_dim_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Job: build and materialise the customer dimension from the bronze tables of `folder`."""
    return _published(Star(spark, folder, DEFAULT_AS_OF), "dim_customers")


def gold_dim_products(spark: SparkSession, folder: str) -> DataFrame:
    """Job: build and materialise the product dimension from the bronze tables of `folder`."""
    return _published(Star(spark, folder, DEFAULT_AS_OF), "dim_products")


def gold_fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Job: build the sales fact over materialised dimensions."""
    return _published(Star(spark, folder, DEFAULT_AS_OF), "fact_sales")


def gold_flat_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Job: build and write the flat sales table."""
    return _published(Star(spark, folder, DEFAULT_AS_OF), "flat_sales")


def surrogate_key_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Job: dense customer keys by ascending customer id over the silver customers."""
    star = Star(spark, folder, DEFAULT_AS_OF)
    cust = star.silver_table("crm_cust_info").select(F.col("cst_id").alias("customer_id"))
    return assign_positions(cust, [F.col("customer_id").asc_nulls_first()], "customer_key").select("customer_id", "customer_key")


def surrogate_key_product(spark: SparkSession, folder: str) -> DataFrame:
    """Job: dense product keys by product number over the current silver product versions."""
    star = Star(spark, folder, DEFAULT_AS_OF)
    cur = current_versions(star.silver_table("crm_prd_info"), "prd_end_dt").select(
        F.col("prd_id").alias("product_id"), F.col("prd_key").alias("product_number"))
    order = [F.col("product_number").asc_nulls_first(), F.col("product_id").asc_nulls_first()]
    return assign_positions(cur, order, "product_key").select("product_id", "product_number", "product_key")


def fact_key_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Job: matched, unmatched and fanned-out sales lines per dimension of the fact lookup.

    fanned counts silver sales lines whose natural key matches more than one dimension row.
    """
    star = Star(spark, folder, DEFAULT_AS_OF)
    fact = star.fact_sales()
    sales = star.silver_table("crm_sales_details")
    parts = []
    for dimension, key, dim, natural, sales_key in [
        ("customer", "customer_key", star.dim_customers(), "customer_id", "sls_cust_id"),
        ("product", "product_key", star.dim_products(), "product_number", "sls_prd_key"),
    ]:
        matched = fact.agg(
            F.lit(dimension).alias("dimension"),
            F.count(key).alias("matched"),
            F.count_if(F.col(key).isNull()).alias("unmatched"),
        )
        repeated = dim.groupBy(natural).count().where("count > 1").select(F.col(natural).alias("_k"))
        fanned = sales.join(repeated, sales[sales_key] == repeated["_k"], "left_semi").agg(
            F.lit(dimension).alias("dimension"), F.count(F.lit(1)).alias("fanned")
        )
        parts.append(matched.join(fanned, "dimension"))
    out = parts[0].unionByName(parts[1])
    return out.select("dimension", *[F.col(c).cast("bigint") for c in ["matched", "unmatched", "fanned"]])
