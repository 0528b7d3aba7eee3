"""Declared schemas of every table the warehouse writes.

Column order and types are part of the contract with downstream readers: writers select exactly these
columns in this order, and a write fails rather than change a declared schema.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*cols: tuple[str, DataType]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in cols])


S, L, I, D, T = StringType(), LongType(), IntegerType(), DateType(), TimestampType()

BRONZE: dict[str, StructType] = {
    "crm_cust_info": _schema(
        ("cst_id", L), ("cst_key", S), ("cst_firstname", S), ("cst_lastname", S),
        ("cst_marital_status", S), ("cst_gndr", S), ("cst_create_date", D),
    ),
    "crm_prd_info": _schema(
        ("prd_id", L), ("prd_key", S), ("prd_nm", S), ("prd_cost", I), ("prd_line", S),
        ("prd_start_dt", D), ("prd_end_dt", D),
    ),
    "crm_sales_details": _schema(
        ("sls_ord_num", S), ("sls_prd_key", S), ("sls_cust_id", L), ("sls_order_dt", I),
        ("sls_ship_dt", I), ("sls_due_dt", I), ("sls_sales", I), ("sls_quantity", I), ("sls_price", I),
    ),
    "erp_cust_az12": _schema(("cid", S), ("bdate", D), ("gen", S)),
    "erp_loc_a101": _schema(("cid", S), ("cntry", S)),
    "erp_px_cat_g1v2": _schema(("id", S), ("cat", S), ("subcat", S), ("maintenance", S)),
}

SILVER: dict[str, StructType] = {
    "crm_cust_info": _schema(*[(f.name, f.dataType) for f in BRONZE["crm_cust_info"]], ("dwh_create_date", T)),
    "crm_prd_info": _schema(
        ("prd_id", L), ("cat_id", S), ("prd_key", S), ("prd_nm", S), ("prd_cost", I), ("prd_line", S),
        ("prd_start_dt", D), ("prd_end_dt", D), ("dwh_create_date", T),
    ),
    "crm_sales_details": _schema(
        ("sls_ord_num", S), ("sls_prd_key", S), ("sls_cust_id", L), ("sls_order_dt", D),
        ("sls_ship_dt", D), ("sls_due_dt", D), ("sls_sales", I), ("sls_quantity", I), ("sls_price", I),
        ("dwh_create_date", T),
    ),
    "erp_cust_az12": _schema(("cid", S), ("bdate", D), ("gen", S), ("dwh_create_date", T)),
    "erp_loc_a101": _schema(("cid", S), ("cntry", S), ("dwh_create_date", T)),
    "erp_px_cat_g1v2": _schema(("id", S), ("cat", S), ("subcat", S), ("maintenance", S), ("dwh_create_date", T)),
}

GOLD: dict[str, StructType] = {
    "dim_customers": _schema(
        ("customer_key", L), ("customer_id", L), ("customer_number", S), ("first_name", S),
        ("last_name", S), ("country", S), ("gender", S), ("marital_status", S), ("create_date", D),
        ("birthdate", D),
    ),
    "dim_products": _schema(
        ("product_key", L), ("product_id", L), ("product_number", S), ("product_name", S),
        ("category_id", S), ("category", S), ("subcategory", S), ("maintenance", S), ("cost", I),
        ("product_line", S), ("start_date", D),
    ),
    "fact_sales": _schema(
        ("order_number", S), ("customer_key", L), ("product_key", L), ("order_date", D),
        ("shipping_date", D), ("due_date", D), ("sales_amount", I), ("quantity", I), ("price", I),
    ),
    "flat_sales": _schema(
        ("order_number", S), ("order_date", D), ("shipping_date", D), ("due_date", D),
        ("sales_amount", I), ("quantity", I), ("price", I), ("customer_id", L), ("customer_number", S),
        ("first_name", S), ("last_name", S), ("country", S), ("gender", S), ("product_id", L),
        ("product_number", S), ("product_name", S), ("category", S), ("subcategory", S),
        ("product_line", S),
    ),
}

QUARANTINE = _schema(("source_file", S), ("line_no", L), ("line", S))

LOAD_AUDIT = _schema(
    ("run_id", S), ("layer", S), ("table_name", S), ("rows", L), ("seconds", DoubleType()),
    ("status", S), ("error", S), ("started_at", T),
)

SCHEMAS: dict[str, dict[str, StructType]] = {"bronze": BRONZE, "silver": SILVER, "gold": GOLD}

__all__ = ["BRONZE", "SILVER", "GOLD", "QUARANTINE", "LOAD_AUDIT", "SCHEMAS"]
