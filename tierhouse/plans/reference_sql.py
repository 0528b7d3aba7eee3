"""Reference SQL (DuckDB dialect) stating what each query returns, used to test the Spark jobs.

Each query's statement is its own file in `sql/`, over the given tables registered as views under
their names. `_silver.sql` and `_gold.sql` hold the shared silver and gold definitions as CTEs, put in
place of the `__SILVER__` and `__GOLD__` markers. Run parameters are fixed: as_of 2026-01-01 and the
run timestamp 2026-01-01 00:00:00, the jobs' defaults.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

# Checks counted by the quality report, in report order.
REPORTED_CHECKS = [
    "chk_pk_bronze", "chk_untrimmed", "chk_value_range_cost", "chk_birthdate_range",
    "chk_date_order_products", "chk_invalid_yyyymmdd", "chk_orphan_sales_product",
    "chk_orphan_sales_customer", "chk_orphan_erp_cust", "chk_orphan_erp_loc", "chk_orphan_category",
    "chk_pk_silver", "chk_sales_consistency", "chk_pk_gold", "chk_natural_key_gold",
    "chk_fact_connectivity", "chk_text_length", "chk_latest_ties", "chk_erp_key_conflicts",
]


def _fragment(name: str) -> str:
    return (SQL_DIR / f"_{name}.sql").read_text().strip()


def _expand(text: str) -> str:
    return text.replace("__SILVER__", _fragment("silver")).replace("__GOLD__", _fragment("gold"))


def _quality_report(statements: dict[str, str]) -> str:
    parts = [
        f"SELECT '{name}' AS check_name, (SELECT count(*) FROM ({statements[name]})) AS violations"
        for name in REPORTED_CHECKS
    ]
    parts.append(
        "SELECT 'chk_nondate_yyyymmdd', (SELECT CAST(sum(cells) AS BIGINT) FROM "
        f"({statements['chk_nondate_yyyymmdd']}))"
    )
    for layer in ("bronze", "silver"):
        parts.append(
            f"SELECT 'chk_date_order_sales_{layer}', (SELECT violations FROM "
            f"({statements['chk_date_order_sales']}) WHERE layer = '{layer}')"
        )
    return "\nUNION ALL\n".join(parts)


def reference_sql() -> dict[str, str]:
    """Query name to DuckDB statement, for every query that SQL can state."""
    statements = {
        path.stem: _expand(path.read_text())
        for path in sorted(SQL_DIR.glob("*.sql"))
        if not path.stem.startswith("_")
    }
    statements["quality_report"] = _quality_report(statements)
    return statements
