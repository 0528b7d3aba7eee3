"""Quality checks: each check returns its findings as a DataFrame, and the report counts them.

Checks read bronze tables as given and the silver and gold tables built from them. Counting checks are
aggregations with map-side combining; orphan checks are null-aware anti-joins. No check collects findings
to the driver.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierhouse.functions import (
    amounts_consistent,
    is_nondate_yyyymmdd,
    is_out_of_range_yyyymmdd,
    is_untrimmed,
    over_length,
    remove_dashes_after,
    repair_price,
    repair_sales,
    strip_prefix_once,
)
from tierhouse.operators import latest_per_key, left_lookup, not_in, rows_not_in
from tierhouse.plans.gold import Star
from tierhouse.plans.params import DEFAULT_AS_OF, run_times
from tierhouse.plans.silver import SALES_DATES, nondate_cells, read_bronze_tables
from tierhouse.schemas import BRONZE

# Earliest plausible birth date of a customer.
EARLIEST_BIRTHDATE = dt.date(1924, 1, 1)
# Longest text that a raw column may hold.
MOST_CHARACTERS = 50


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def _key_counts(df: DataFrame, table: str, key: str, with_nulls: bool, out: str = "id") -> DataFrame:
    bad = F.col("rows") > 1
    if with_nulls:
        bad = bad | F.col(key).isNull()
    return (
        df.groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
        .where(bad)
        .select(F.lit(table).alias("table_name"), F.col(key).alias(out), "rows")
    )


def pk_bronze(cust: DataFrame, prd: DataFrame) -> DataFrame:
    """Raw customer ids that are NULL or repeated, raw product ids that are repeated."""
    return _key_counts(cust, "crm_cust_info", "cst_id", True).unionByName(
        _key_counts(prd, "crm_prd_info", "prd_id", False))


def pk_silver(cust: DataFrame, prd: DataFrame) -> DataFrame:
    """Clean customer and product ids that are NULL or repeated (expected: none)."""
    return _key_counts(cust, "crm_cust_info", "cst_id", True).unionByName(
        _key_counts(prd, "crm_prd_info", "prd_id", True))


def pk_gold(dim_c: DataFrame, dim_p: DataFrame) -> DataFrame:
    """Surrogate keys held by more than one dimension row (expected: none)."""
    return _key_counts(dim_c, "dim_customers", "customer_key", False, "key_value").unionByName(
        _key_counts(dim_p, "dim_products", "product_key", False, "key_value"))


def natural_key_gold(dim_c: DataFrame, dim_p: DataFrame) -> DataFrame:
    """Natural keys repeated in a dimension; each makes the sales fact fan out."""
    c = _key_counts(dim_c.withColumn("customer_id", F.col("customer_id").cast("string")),
                    "dim_customers", "customer_id", False, "key_value")
    p = _key_counts(dim_p, "dim_products", "product_number", False, "key_value")
    return c.unionByName(p)


def fact_connectivity(fact: DataFrame, dim_c: DataFrame, dim_p: DataFrame) -> DataFrame:
    """Fact rows whose customer or product key finds no dimension row (a NULL key finds none)."""
    ck = dim_c.select(F.col("customer_key").alias("_ck"), F.lit(True).alias("_c_ok"))
    pk = dim_p.select(F.col("product_key").alias("_pk"), F.lit(True).alias("_p_ok"))
    joined = left_lookup(left_lookup(fact, ck, "customer_key", "_ck"), pk, "product_key", "_pk")
    return joined.where(F.col("_c_ok").isNull() | F.col("_p_ok").isNull()).select(
        "order_number", "customer_key", "product_key", "sales_amount")


# Columns watched for leading or trailing spaces: (layer, table, column).
UNTRIMMED_WATCH = [
    ("bronze", "crm_cust_info", "cst_key"),
    ("bronze", "crm_cust_info", "cst_firstname"),
    ("bronze", "crm_cust_info", "cst_lastname"),
    ("bronze", "crm_prd_info", "prd_nm"),
    ("bronze", "crm_sales_details", "sls_ord_num"),
    ("bronze", "erp_px_cat_g1v2", "maintenance"),
    ("silver", "crm_cust_info", "cst_key"),
    ("silver", "crm_prd_info", "prd_nm"),
    ("silver", "erp_px_cat_g1v2", "cat"),
    ("silver", "erp_px_cat_g1v2", "subcat"),
    ("silver", "erp_px_cat_g1v2", "maintenance"),
]

# Code and category columns listed for review: (layer, table, column).
DOMAIN_COLUMNS = [
    ("bronze", "crm_cust_info", "cst_marital_status"),
    ("bronze", "crm_cust_info", "cst_gndr"),
    ("bronze", "erp_cust_az12", "gen"),
    ("bronze", "erp_loc_a101", "cid"),
    ("bronze", "erp_px_cat_g1v2", "cat"),
    ("bronze", "erp_px_cat_g1v2", "subcat"),
    ("bronze", "erp_px_cat_g1v2", "maintenance"),
    ("silver", "crm_cust_info", "cst_marital_status"),
    ("silver", "crm_prd_info", "prd_line"),
    ("silver", "erp_cust_az12", "gen"),
    ("silver", "erp_loc_a101", "cntry"),
    ("silver", "erp_px_cat_g1v2", "maintenance"),
]


def _cells(df: DataFrame, columns: list[str], keep: Column | None = None) -> DataFrame:
    """(column_name, value) for the given text columns of `df`, one pass, optionally filtered."""
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns]))
    out = df.select(cells.alias("_cell")).select("_cell.column_name", "_cell.value")
    return out if keep is None else out.where(keep)


def _by_table(watch: list[tuple[str, str, str]]) -> dict[tuple[str, str], list[str]]:
    groups: dict[tuple[str, str], list[str]] = {}
    for layer, table, column in watch:
        groups.setdefault((layer, table), []).append(column)
    return groups


def untrimmed(tables: dict[tuple[str, str], DataFrame]) -> DataFrame:
    """Cells of the watched columns of `tables` with leading or trailing spaces; one row per cell."""
    parts = [
        _cells(tables[(layer, table)], cols, is_untrimmed(F.col("value"))).select(
            F.lit(layer).alias("layer"), F.lit(table).alias("table_name"), "column_name", "value")
        for (layer, table), cols in _by_table(UNTRIMMED_WATCH).items() if (layer, table) in tables
    ]
    return _union(parts)


def domain_values(tables: dict[tuple[str, str], DataFrame]) -> DataFrame:
    """Distinct values of the listed code columns, with counts; NULL is a value of its own."""
    parts = [
        _cells(tables[(layer, table)], cols)
        .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(layer).alias("layer"), F.lit(table).alias("table_name"), "column_name", "value", "rows")
        for (layer, table), cols in _by_table(DOMAIN_COLUMNS).items()
    ]
    return _union(parts)


def value_range_cost(bronze_prd: DataFrame, silver_prd: DataFrame) -> DataFrame:
    """Product versions with a negative or missing cost, raw and clean."""
    bad = (F.col("prd_cost") < 0) | F.col("prd_cost").isNull()
    return _union([
        df.where(bad).select(F.lit(layer).alias("layer"), "prd_id", "prd_cost")
        for layer, df in [("bronze", bronze_prd), ("silver", silver_prd)]
    ])


def birthdate_range(bronze_az: DataFrame, silver_az: DataFrame, as_of: dt.date) -> DataFrame:
    """Raw birth dates after `as_of` (one row per raw row) and distinct clean ones outside 1924-01-01..as_of."""
    raw = bronze_az.where(F.col("bdate") > F.lit(as_of)).select(F.lit("bronze").alias("layer"), "cid", "bdate")
    clean = (
        silver_az.where((F.col("bdate") < F.lit(EARLIEST_BIRTHDATE)) | (F.col("bdate") > F.lit(as_of)))
        .select("bdate").distinct()
        .select(F.lit("silver").alias("layer"), F.lit(None).cast("string").alias("cid"), "bdate")
    )
    return raw.unionByName(clean)


def date_order_products(bronze_prd: DataFrame, silver_prd: DataFrame) -> DataFrame:
    """Product versions that end before they start, raw and clean."""
    return _union([
        df.where(F.col("prd_end_dt") < F.col("prd_start_dt"))
        .select(F.lit(layer).alias("layer"), "prd_id", "prd_start_dt", "prd_end_dt")
        for layer, df in [("bronze", bronze_prd), ("silver", silver_prd)]
    ])


def ordered_late() -> Column:
    late = (F.col("sls_order_dt") > F.col("sls_ship_dt")) | (F.col("sls_order_dt") > F.col("sls_due_dt"))
    return F.coalesce(late, F.lit(False))


def date_order_sales(bronze_sales: DataFrame, silver_sales: DataFrame) -> DataFrame:
    """Per layer, sales lines ordered after they shipped or fell due (both layers always present)."""
    def count(df: DataFrame, layer: str) -> DataFrame:
        return df.agg(F.lit(layer).alias("layer"), F.count_if(ordered_late()).alias("violations"))
    return count(bronze_sales, "bronze").unionByName(count(silver_sales, "silver"))


def _date_cells(bronze_sales: DataFrame) -> DataFrame:
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in SALES_DATES]))
    return bronze_sales.select(cells.alias("_c")).select("_c.column_name", "_c.value")


def invalid_yyyymmdd(bronze_sales: DataFrame) -> DataFrame:
    """Distinct (column, raw value) pairs that cannot be a plausible yyyymmdd date, with cell counts."""
    return (
        _date_cells(bronze_sales).where(is_out_of_range_yyyymmdd(F.col("value")))
        .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
    )


def orphan_sales_product(bronze_sales: DataFrame, silver_prd: DataFrame, counted: bool = False) -> DataFrame:
    """Raw sales lines whose product key is NOT IN the clean product keys; if `counted`, these keys with their `rows`."""
    found = rows_not_in(bronze_sales, "sls_prd_key", silver_prd, F.col("prd_key"), counted=counted)
    return found.select("rows" if counted else "sls_ord_num", "sls_prd_key")


def orphan_sales_customer(bronze_sales: DataFrame, silver_cust: DataFrame, counted: bool = False) -> DataFrame:
    """Raw sales lines whose customer id is NOT IN the clean customer ids; if `counted`, these ids with their `rows`."""
    found = rows_not_in(bronze_sales, "sls_cust_id", silver_cust, F.col("cst_id"), counted=counted)
    return found.select("rows" if counted else "sls_ord_num", "sls_cust_id")


def orphan_erp_cust(bronze_az: DataFrame, bronze_cust: DataFrame) -> DataFrame:
    """ERP birth-data rows whose cleaned id is NOT IN the raw CRM customer numbers."""
    erp = bronze_az.select("cid", strip_prefix_once(F.col("cid")).alias("clean_cid"))
    return not_in(erp, F.col("clean_cid"), bronze_cust, F.col("cst_key")).select("cid", "clean_cid")


def orphan_erp_loc(bronze_loc: DataFrame, bronze_cust: DataFrame) -> DataFrame:
    """ERP location rows whose cleaned id is NOT IN the raw CRM customer numbers."""
    loc = bronze_loc.select("cid", remove_dashes_after(F.col("cid")).alias("clean_cid"))
    return not_in(loc, F.col("clean_cid"), bronze_cust, F.col("cst_key")).select("cid", "clean_cid")


def orphan_category(bronze_cat: DataFrame, silver_prd: DataFrame) -> DataFrame:
    """Category rows whose id is NOT IN the category ids of the clean products."""
    return not_in(bronze_cat, F.col("id"), silver_prd, F.col("cat_id")).select("id")


def _inconsistent(df: DataFrame) -> DataFrame:
    return df.where(~amounts_consistent(F.col("sls_sales"), F.col("sls_quantity"), F.col("sls_price")))


def sales_consistency(silver_sales: DataFrame) -> DataFrame:
    """Distinct clean (sales, quantity, price) triples that break sales = quantity * price or are not positive."""
    return _inconsistent(silver_sales).select("sls_sales", "sls_quantity", "sls_price").distinct()


def sales_repair_preview(silver_sales: DataFrame) -> DataFrame:
    """Inconsistent clean sales lines next to what the repair rules would make of them now."""
    s, q, p = F.col("sls_sales"), F.col("sls_quantity"), F.col("sls_price")
    return _inconsistent(silver_sales).select(
        "sls_sales", "sls_quantity", "sls_price",
        repair_sales(s, q, p).alias("re_sales"), repair_price(s, q, p).alias("re_price"))


def silver_violations(silver: Mapping[str, DataFrame], as_of: dt.date) -> DataFrame:
    """Violations (check_name, violations) of every check that clean tables can fail by themselves.

    Give it to `load_silver` as its check, with `as_of` filled in, to publish clean tables only.
    """
    clean = {("silver", t): df for t, df in silver.items()}
    none = {t: df.limit(0) for t, df in silver.items()}
    findings = {
        "chk_pk_silver": pk_silver(silver["crm_cust_info"], silver["crm_prd_info"]),
        "chk_untrimmed": untrimmed(clean),
        "chk_value_range_cost": value_range_cost(none["crm_prd_info"], silver["crm_prd_info"]),
        "chk_birthdate_range": birthdate_range(none["erp_cust_az12"], silver["erp_cust_az12"], as_of),
        "chk_date_order_products": date_order_products(none["crm_prd_info"], silver["crm_prd_info"]),
        "chk_date_order_sales": silver["crm_sales_details"].where(ordered_late()),
        "chk_sales_consistency": sales_consistency(silver["crm_sales_details"]),
    }
    return _union([
        found.agg(F.count(F.lit(1)).alias("violations")).select(F.lit(name).alias("check_name"), "violations")
        for name, found in findings.items()
    ])


def _text_columns(table: str) -> list[str]:
    return [f.name for f in BRONZE[table] if f.dataType.simpleString() == "string"]


def text_length(bronze: dict[str, DataFrame], limit: int = MOST_CHARACTERS) -> DataFrame:
    """Distinct raw text values over `limit` characters, per table and column, with cell counts."""
    parts = []
    for table, df in bronze.items():
        parts.append(
            _cells(df, _text_columns(table), over_length(F.col("value"), limit))
            .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(table).alias("table_name"), "column_name", "value", "rows")
        )
    return _union(parts)


def raw_sales_violations(bronze_sales: DataFrame) -> DataFrame:
    """Violations (check_name, violations) of all checks that look at one raw sales line, in one pass.

    Only lines with a violation are taken apart. What a line violates is counted per check, column and value
    before it is shuffled. Two of the checks report distinct values, the others cells or lines.
    """
    watched = _by_table(UNTRIMMED_WATCH)[("bronze", "crm_sales_details")]
    rules = [
        *[("chk_invalid_yyyymmdd", c, is_out_of_range_yyyymmdd(F.col(c))) for c in SALES_DATES],
        *[("chk_text_length", c, over_length(F.col(c), MOST_CHARACTERS)) for c in _text_columns("crm_sales_details")],
        *[("chk_nondate_yyyymmdd", c, is_nondate_yyyymmdd(F.col(c))) for c in SALES_DATES],
        *[("chk_untrimmed", c, is_untrimmed(F.col(c))) for c in watched],
        ("chk_date_order_sales_bronze", "sls_order_dt", ordered_late()),
    ]
    found = F.array(*[
        F.when(bad, F.struct(F.lit(check).alias("check_name"), F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")))
        for check, c, bad in rules
    ])
    values = (
        bronze_sales.where(reduce(or_, [bad for _, _, bad in rules]))
        .select(F.explode(F.array_compact(found)).alias("found"))
        .groupBy("found.check_name", "found.column_name", "found.value").agg(F.count(F.lit(1)).alias("rows"))
    )
    distinct = F.col("check_name").isin("chk_invalid_yyyymmdd", "chk_text_length")
    return values.groupBy("check_name").agg(F.sum(F.when(distinct, 1).otherwise(F.col("rows"))).alias("violations"))


CUSTOMER_COLUMNS = list(BRONZE["crm_cust_info"].names)


def latest_ties(bronze_cust: DataFrame) -> DataFrame:
    """Customers whose latest raw rows (greatest create date, NULL lowest) hold several distinct rows.

    Exact repeats are first collapsed with their count (map-side), then the variants of each date, and only
    the latest date of an id goes on, so no step gathers all rows of one id in one task before combining them.
    """
    variants = (
        bronze_cust.where(F.col("cst_id").isNotNull())
        .groupBy(*CUSTOMER_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    )
    dates = (
        variants.groupBy("cst_id", F.col("cst_create_date").alias("latest_date"))
        .agg(F.sum("_n").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("variants"))
    )
    return latest_per_key(dates, ["cst_id"], [F.col("latest_date").desc_nulls_last()]).where(F.col("variants") > 1)


def erp_key_conflicts(silver_az: DataFrame, silver_loc: DataFrame) -> DataFrame:
    """Cleaned ERP customer numbers occurring in several rows of one table, with distinct variants."""
    def conflicts(df: DataFrame, table: str, cols: list[str]) -> DataFrame:
        variants = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
        return (
            variants.groupBy("cid").agg(F.sum("_n").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("variants"))
            .where(F.col("rows") > 1)
            .select(F.lit(table).alias("table_name"), "cid", "rows", "variants")
        )
    return conflicts(silver_az, "erp_cust_az12", ["cid", "bdate", "gen"]).unionByName(
        conflicts(silver_loc, "erp_loc_a101", ["cid", "cntry"]))


# Checks that can count the lines of each key instead of listing them.
COUNTED = ("chk_orphan_sales_product", "chk_orphan_sales_customer")


class Checks:
    """All checks over one run: bronze tables as given, silver and gold built from them.

    `materialize_silver` writes each silver table before its first use. That pays off when many checks
    read it; a single check reads it as a plan. `as_of` and `run_ts` are today and now where neither is given.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        as_of: dt.date | None = None,
        materialize_silver: bool = False,
        run_ts: dt.datetime | None = None,
    ):
        self.spark = spark
        self.as_of, run_ts = run_times(as_of, run_ts)
        self.bronze = read_bronze_tables(spark, folder)
        self.star = Star(spark, folder, self.as_of, materialize_silver=materialize_silver, run_ts=run_ts)

    def silver(self, name: str) -> DataFrame:
        return self.star.silver_table(name)

    def _tables(self, watch) -> dict[tuple[str, str], DataFrame]:
        return {
            (layer, table): (self.bronze[table] if layer == "bronze" else self.silver(table))
            for layer, table, _ in watch
        }

    def all(self, counted: bool = False) -> dict[str, DataFrame]:
        """Every check by name, as lazy DataFrames. If `counted`, those of COUNTED give keys with their `rows`."""
        b, s = self.bronze, self.silver
        dim_c, dim_p = self.star.dim_customers(), self.star.dim_products()
        return {
            "chk_pk_bronze": pk_bronze(b["crm_cust_info"], b["crm_prd_info"]),
            "chk_untrimmed": untrimmed(self._tables(UNTRIMMED_WATCH)),
            "chk_value_range_cost": value_range_cost(b["crm_prd_info"], s("crm_prd_info")),
            "chk_birthdate_range": birthdate_range(b["erp_cust_az12"], s("erp_cust_az12"), self.as_of),
            "chk_date_order_products": date_order_products(b["crm_prd_info"], s("crm_prd_info")),
            "chk_invalid_yyyymmdd": invalid_yyyymmdd(b["crm_sales_details"]),
            "chk_orphan_sales_product": orphan_sales_product(b["crm_sales_details"], s("crm_prd_info"), counted),
            "chk_orphan_sales_customer": orphan_sales_customer(b["crm_sales_details"], s("crm_cust_info"), counted),
            "chk_orphan_erp_cust": orphan_erp_cust(b["erp_cust_az12"], b["crm_cust_info"]),
            "chk_orphan_erp_loc": orphan_erp_loc(b["erp_loc_a101"], b["crm_cust_info"]),
            "chk_orphan_category": orphan_category(b["erp_px_cat_g1v2"], s("crm_prd_info")),
            "chk_pk_silver": pk_silver(s("crm_cust_info"), s("crm_prd_info")),
            "chk_sales_consistency": sales_consistency(s("crm_sales_details")),
            "chk_pk_gold": pk_gold(dim_c, dim_p),
            "chk_natural_key_gold": natural_key_gold(dim_c, dim_p),
            "chk_fact_connectivity": fact_connectivity(self.star.fact_sales(), dim_c, dim_p),
            "chk_text_length": text_length(b),
            "chk_latest_ties": latest_ties(b["crm_cust_info"]),
            "chk_erp_key_conflicts": erp_key_conflicts(s("erp_cust_az12"), s("erp_loc_a101")),
        }

    def report(self) -> DataFrame:
        """One row per check with its violation count.

        All counts form one plan, so the scans of every check run as stages of a single job instead of one
        job per check. The checks that look at one raw sales line share a pass.
        """
        checks, sales = self.all(counted=True), self.bronze["crm_sales_details"]
        del checks["chk_invalid_yyyymmdd"]
        watched = self._tables(UNTRIMMED_WATCH)
        del watched[("bronze", "crm_sales_details")]
        checks["chk_untrimmed"] = untrimmed(watched)
        checks["chk_text_length"] = text_length({t: df for t, df in self.bronze.items() if t != "crm_sales_details"})
        clean_late = self.silver("crm_sales_details").agg(F.count_if(ordered_late()).alias("violations"))
        none = self.spark.range(1).select(
            F.explode(F.array(*map(F.lit, ["chk_invalid_yyyymmdd", "chk_nondate_yyyymmdd", "chk_date_order_sales_bronze"])))
            .alias("check_name"), F.lit(0).cast("bigint").alias("violations"))
        violations = {name: F.coalesce(F.sum("rows"), F.lit(0)) if name in COUNTED else F.count(F.lit(1)) for name in checks}
        parts = [
            df.agg(violations[name].alias("violations")).select(F.lit(name).alias("check_name"), "violations")
            for name, df in checks.items()
        ]
        parts += [
            raw_sales_violations(sales),
            clean_late.select(F.lit("chk_date_order_sales_silver").alias("check_name"), "violations"),
            none,
        ]
        return _union(parts).groupBy("check_name").agg(F.sum("violations").alias("violations"))


def chk_pk_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Job: raw customer ids NULL or repeated, raw product ids repeated."""
    b = read_bronze_tables(spark, folder)
    return pk_bronze(b["crm_cust_info"], b["crm_prd_info"])


def chk_pk_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Job: clean customer and product ids NULL or repeated."""
    star = Star(spark, folder, DEFAULT_AS_OF)
    return pk_silver(star.silver_table("crm_cust_info"), star.silver_table("crm_prd_info"))


def chk_pk_gold(spark: SparkSession, folder: str) -> DataFrame:
    """Job: repeated dimension surrogate keys."""
    star = Star(spark, folder, DEFAULT_AS_OF)
    return pk_gold(star.dim_customers(), star.dim_products())


def chk_natural_key_gold(spark: SparkSession, folder: str) -> DataFrame:
    """Job: repeated dimension natural keys."""
    star = Star(spark, folder, DEFAULT_AS_OF)
    return natural_key_gold(star.dim_customers(), star.dim_products())


def chk_fact_connectivity(spark: SparkSession, folder: str) -> DataFrame:
    """Job: fact rows connected to no customer or no product."""
    star = Star(spark, folder, DEFAULT_AS_OF)
    return fact_connectivity(star.fact_sales(), star.dim_customers(), star.dim_products())


def chk_untrimmed(spark: SparkSession, folder: str) -> DataFrame:
    """Job: watched text cells with leading or trailing spaces, raw and clean."""
    c = Checks(spark, folder, DEFAULT_AS_OF)
    return untrimmed(c._tables(UNTRIMMED_WATCH))


def domain_values_job(spark: SparkSession, folder: str) -> DataFrame:
    """Job: distinct values of code and category columns with counts, raw and clean."""
    c = Checks(spark, folder, DEFAULT_AS_OF)
    return domain_values(c._tables(DOMAIN_COLUMNS))


def chk_value_range_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Job: product versions with negative or missing cost, raw and clean."""
    c = Checks(spark, folder, DEFAULT_AS_OF)
    return value_range_cost(c.bronze["crm_prd_info"], c.silver("crm_prd_info"))


def chk_birthdate_range(spark: SparkSession, folder: str) -> DataFrame:
    """Job: future raw birth dates and implausible clean ones."""
    c = Checks(spark, folder, DEFAULT_AS_OF)
    return birthdate_range(c.bronze["erp_cust_az12"], c.silver("erp_cust_az12"), c.as_of)


def chk_date_order_products(spark: SparkSession, folder: str) -> DataFrame:
    """Job: product versions ending before they start, raw and clean."""
    c = Checks(spark, folder, DEFAULT_AS_OF)
    return date_order_products(c.bronze["crm_prd_info"], c.silver("crm_prd_info"))


def chk_date_order_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Job: per layer, sales lines ordered after shipping or due date."""
    c = Checks(spark, folder, DEFAULT_AS_OF)
    return date_order_sales(c.bronze["crm_sales_details"], c.silver("crm_sales_details"))


def chk_invalid_yyyymmdd(spark: SparkSession, folder: str) -> DataFrame:
    """Job: raw integer sales dates that cannot be plausible yyyymmdd dates."""
    return invalid_yyyymmdd(read_bronze_tables(spark, folder)["crm_sales_details"])


def chk_nondate_yyyymmdd(spark: SparkSession, folder: str) -> DataFrame:
    """Job: per date column, 8-digit raw values that are no calendar date."""
    return nondate_cells(read_bronze_tables(spark, folder)["crm_sales_details"])


def chk_orphan_sales_product(spark: SparkSession, folder: str) -> DataFrame:
    """Job: raw sales lines whose product key matches no clean product."""
    c = Checks(spark, folder, DEFAULT_AS_OF)
    return orphan_sales_product(c.bronze["crm_sales_details"], c.silver("crm_prd_info"))


def chk_orphan_sales_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Job: raw sales lines whose customer id matches no clean customer."""
    c = Checks(spark, folder, DEFAULT_AS_OF)
    return orphan_sales_customer(c.bronze["crm_sales_details"], c.silver("crm_cust_info"))


def chk_orphan_erp_cust(spark: SparkSession, folder: str) -> DataFrame:
    """Job: ERP birth-data rows matching no raw CRM customer number."""
    b = read_bronze_tables(spark, folder)
    return orphan_erp_cust(b["erp_cust_az12"], b["crm_cust_info"])


def chk_orphan_erp_loc(spark: SparkSession, folder: str) -> DataFrame:
    """Job: ERP location rows matching no raw CRM customer number."""
    b = read_bronze_tables(spark, folder)
    return orphan_erp_loc(b["erp_loc_a101"], b["crm_cust_info"])


def chk_orphan_category(spark: SparkSession, folder: str) -> DataFrame:
    """Job: category ids no clean product uses."""
    c = Checks(spark, folder, DEFAULT_AS_OF)
    return orphan_category(c.bronze["erp_px_cat_g1v2"], c.silver("crm_prd_info"))


def chk_sales_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Job: distinct inconsistent clean amount triples."""
    return sales_consistency(Star(spark, folder, DEFAULT_AS_OF).silver_table("crm_sales_details"))


def sales_repair_preview_job(spark: SparkSession, folder: str) -> DataFrame:
    """Job: inconsistent clean sales lines with the values the repair rules would give them."""
    return sales_repair_preview(Star(spark, folder, DEFAULT_AS_OF).silver_table("crm_sales_details"))


def chk_text_length(spark: SparkSession, folder: str) -> DataFrame:
    """Job: raw text values over the 50-character limit."""
    return text_length(read_bronze_tables(spark, folder))


def chk_latest_ties(spark: SparkSession, folder: str) -> DataFrame:
    """Job: customers whose latest raw record is ambiguous."""
    return latest_ties(read_bronze_tables(spark, folder)["crm_cust_info"])


def chk_erp_key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Job: cleaned ERP customer numbers occurring in several rows."""
    star = Star(spark, folder, DEFAULT_AS_OF)
    return erp_key_conflicts(star.silver_table("erp_cust_az12"), star.silver_table("erp_loc_a101"))


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Job: one row per check with its violation count, written as a table."""
    c = Checks(spark, folder, DEFAULT_AS_OF, materialize_silver=True)
    report = c.report()
    c.star.warehouse.publish(report, "gold", "quality_report", c.star.run_id)
    return c.star.warehouse.read("gold", "quality_report")
