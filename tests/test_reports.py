"""Report rules checked on small flat sales tables built here."""

from __future__ import annotations

from tierhouse.plans import reports

FLAT_SCHEMA = (
    "product_id long, product_number string, product_name string, category string, "
    "order_number string, sales_amount long, quantity long"
)


def _flat(spark, rows):
    return spark.createDataFrame(rows, FLAT_SCHEMA)


def _brute_force_ranking(rows, top):
    per_product = {}
    for pid, number, name, category, order, sales, quantity in rows:
        if pid is None:
            continue
        p = per_product.setdefault(pid, {"number": number, "name": name, "category": category,
                                         "sales": None, "quantity": None, "orders": set()})
        if sales is not None:
            p["sales"] = (p["sales"] or 0) + sales
        if quantity is not None:
            p["quantity"] = (p["quantity"] or 0) + quantity
        if order is not None:
            p["orders"].add(order)
    out = set()
    for pid, p in per_product.items():
        same = [q for q in per_product.values() if q["category"] == p["category"]]
        if p["sales"] is None:
            rank = 1 + sum(1 for q in same if q["sales"] is not None)
        else:
            rank = 1 + sum(1 for q in same if q["sales"] is not None and q["sales"] > p["sales"])
        if rank <= top:
            out.add((p["category"], rank, pid, p["number"], p["name"], p["sales"], p["quantity"],
                     len(p["orders"])))
    return out


ROWS = [
    # category A: products 1 and 2 tie on sales at the top, 3 and 4 tie at the last kept place
    (1, "P1", "one", "A", "O1", 100, 1), (1, "P1", "one", "A", "O2", 50, 1),
    (2, "P2", "two", "A", "O3", 150, 3),
    (3, "P3", "three", "A", "O4", 80, 2), (4, "P4", "four", "A", "O4", 80, 2),
    (5, "P5", "five", "A", "O5", 10, 1),
    # NULL category is a group of its own; a product with only NULL sales ranks last
    (6, "P6", "six", None, "O6", 30, 1), (7, "P7", "seven", None, "O7", None, 4),
    (7, "P7", "seven", None, None, None, None),
    # repeated lines and a line without product
    (8, "P8", "eight", "B", "O8", 20, 2), (8, "P8", "eight", "B", "O8", 20, 2),
    (None, None, None, "B", "O9", 999, 9),
]


def test_product_ranking_keeps_ties_and_null_groups(spark):
    got = {tuple(r) for r in reports.product_ranking(_flat(spark, ROWS), top=3).collect()}
    assert got == _brute_force_ranking(ROWS, 3)
    assert {r[2] for r in got if r[0] == "A"} == {1, 2, 3, 4}
    assert (None, 2, 7, "P7", "seven", None, 4, 1) in got


def test_product_ranking_of_one_product_per_place(spark):
    got = {tuple(r) for r in reports.product_ranking(_flat(spark, ROWS), top=1).collect()}
    assert got == _brute_force_ranking(ROWS, 1)
