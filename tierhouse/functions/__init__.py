"""Column expressions used by the layer builds and checks.

Every function takes and returns `pyspark.sql.Column`, so the work stays inside Spark's generated code.
"""

from tierhouse.functions.amounts import amounts_consistent, beyond_range, repair_price, repair_sales
from tierhouse.functions.codes import (
    COUNTRY_NAMES,
    ERP_GENDER_LABELS,
    GENDER_LABELS,
    MARITAL_LABELS,
    PRODUCT_LINE_LABELS,
    decode_code,
    decode_erp_gender,
    decode_gender,
    decode_marital_status,
    decode_product_line,
    master_gender,
    standardize_country,
)
from tierhouse.functions.dates import decode_yyyymmdd, is_nondate_yyyymmdd, is_out_of_range_yyyymmdd
from tierhouse.functions.keys import category_id, product_number, remove_dashes_after, strip_prefix_once
from tierhouse.functions.text import is_untrimmed, over_length, trim_spaces

__all__ = [
    "COUNTRY_NAMES", "ERP_GENDER_LABELS", "GENDER_LABELS", "MARITAL_LABELS", "PRODUCT_LINE_LABELS",
    "amounts_consistent", "beyond_range", "category_id", "decode_code", "decode_erp_gender", "decode_gender",
    "decode_marital_status", "decode_product_line", "decode_yyyymmdd", "is_nondate_yyyymmdd",
    "is_out_of_range_yyyymmdd", "is_untrimmed", "master_gender", "over_length", "product_number",
    "remove_dashes_after", "repair_price", "repair_sales", "standardize_country", "strip_prefix_once",
    "trim_spaces",
]
