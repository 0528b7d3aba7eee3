"""The extract parser against a plain Python reading of the same lines."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter

import duckdb
import pytest
from tierhouse.sources import judged, judged_rows, parse_extracts, quarantined, typed_rows
from tierhouse.sources.extracts import ENTITIES

# Field kinds per entity: "t" text, or (type, required).
KINDS = {
    "cust_info": [("bigint", True), "t", "t", "t", "t", "t", ("date", True)],
    "prd_info": [("bigint", True), "t", "t", ("int", False), "t", ("date", False), ("date", False)],
    "sales_details": ["t", "t", ("bigint", False)] + [("int", False)] * 6,
    "cust_az12": ["t", ("date", False), "t"],
    "loc_a101": ["t", "t"],
    "px_cat_g1v2": ["t", "t", "t", "t"],
}


def _split(body: str) -> list[str | None]:
    fields, at = [], 0
    while at <= len(body):
        end = None
        if body[at:at + 1] == '"':
            end = at + 1
            while end < len(body) and (body[end] != '"' or body[end:end + 2] == '""'):
                end += 2 if body[end] == '"' else 1
            end = end + 1 if end < len(body) and body[end + 1:end + 2] in ("", ",") else None
        if end is None:
            end = body.find(",", at) if "," in body[at:] else len(body)
        fields.append(body[at:end])
        at = end + 1
    out = []
    for f in fields:
        if len(f) >= 2 and f[0] == '"' and f[-1] == '"':
            f = f[1:-1].replace('""', '"')
        out.append(None if f == "" else f)
    return out


def _convert(value, kind):
    if kind == "t":
        return value, value is None or len(value) <= 50
    typ, required = kind
    if value is None:
        return None, not required
    if typ in ("bigint", "int"):
        if not re.fullmatch(r"-?[0-9]+", value):
            return None, False
        n, limit = int(value), 2**63 if typ == "bigint" else 2**31
        return n, -limit <= n < limit
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", value):
        return None, False
    try:
        return dt.date.fromisoformat(value), True
    except ValueError:
        return None, False


def brute_force(lines):
    accepted = {e: Counter() for e in KINDS}
    rejected = Counter()
    for source_file, line_no, line in lines:
        if line_no == 1:
            continue
        body = line[:-1] if line.endswith("\r") else line
        if body == "":
            continue
        entity = source_file.split("/")[1]
        fields, kinds = _split(body), KINDS[entity]
        ok, values = len(fields) == len(kinds), []
        if ok:
            for v, k in zip(fields, kinds):
                x, good = _convert(v, k)
                values.append(x)
                ok = ok and good
        if ok:
            accepted[entity][tuple(values)] += 1
        else:
            rejected[(source_file, line_no, line)] += 1
    return accepted, rejected


# Made-up extract lines for the test: quoted commas, CR endings, bad numbers, bad dates, long text.
HANDMADE = [
    ("source_crm/cust_info/extract_900.csv", 1, "cst_id,cst_key,cst_firstname,cst_lastname,cst_marital_status,cst_gndr,cst_create_date"),
    ("source_crm/cust_info/extract_900.csv", 2, '7,AW7,"Ann, Jr.",Lee,S,F,2020-01-31'),
    ("source_crm/cust_info/extract_900.csv", 3, "8,AW8,Bo,Ng,M,M,2021-02-30"),
    ("source_crm/cust_info/extract_900.csv", 4, ",AW9,Cy,Oz,M,M,2021-02-03"),
    ("source_crm/cust_info/extract_900.csv", 5, "9x,AW9,Cy,Oz,M,M,2021-02-03"),
    ("source_crm/cust_info/extract_900.csv", 6, ""),
    ("source_crm/cust_info/extract_900.csv", 7, "10,AW10,Dee,Eve,,,2022-12-01\r"),
    ("source_crm/cust_info/extract_900.csv", 8, "11,AW11," + "x" * 51 + ",Eve,S,F,2022-12-01"),
    ("source_crm/cust_info/extract_900.csv", 9, '12,AW12,5" Ann,Lee,S,F,2020-01-31'),
    ("source_crm/cust_info/extract_900.csv", 10, '13,AW13,"a ""b"", c","",S,F,2020-01-31'),
    ("source_crm/cust_info/extract_900.csv", 11, '14,AW14,"Ann,Lee,S,F,2020-01-31'),
    ("source_crm/cust_info/extract_900.csv", 12, "15,AW15," + '"' * 100_000 + ",Lee,S,F,2020-01-31"),
    ("source_crm/cust_info/extract_900.csv", 13, "16,AW16," + '","' * 50_000),
    ("source_crm/sales_details/extract_900.csv", 1, "header"),
    ("source_crm/sales_details/extract_900.csv", 6, "SO5,AB-1,5,20200101,20200301,,10,2,5\r\r"),
    ("source_crm/sales_details/extract_900.csv", 2, "SO1,AB-1,5,20200230,20200301,,10,2,5"),
    ("source_crm/sales_details/extract_900.csv", 3, "SO2,AB-1,5,20200101,20200301,,3000000000,2,5"),
    ("source_crm/sales_details/extract_900.csv", 4, "SO3,AB-1,5,2020-01-01,20200301,,10,2,5"),
    ("source_crm/sales_details/extract_900.csv", 5, "SO4,AB-1,5,20200101,20200301,,10,2"),
    ("source_erp/loc_a101/extract_900.csv", 1, "CID,CNTRY\r"),
    ("source_erp/loc_a101/extract_900.csv", 2, "AW-1,   \r"),
    ("source_erp/loc_a101/extract_900.csv", 3, "\r"),
    ("source_erp/loc_a101/extract_900.csv", 4, "AW-2,DE\r\r"),
]


def _compare(spark, lines):
    df = spark.createDataFrame(lines, "source_file string, line_no bigint, line string")
    parsed = parse_extracts(df)
    accepted, rejected = brute_force(lines)
    for entity, spec in ENTITIES.items():
        got = Counter(tuple(r) for r in typed_rows(parsed.where(parsed.entity == entity), spec).collect())
        assert got == accepted[entity], entity
    assert Counter(tuple(r) for r in quarantined(parsed).collect()) == rejected


def test_handmade_lines(spark):
    _compare(spark, HANDMADE)


def test_handmade_expectations(spark):
    accepted, rejected = brute_force(HANDMADE)
    assert sum(accepted["cust_info"].values()) == 5  # the quoted name, the CR line, the inch sign, the doubled quotes, the open quote
    assert (None, None) not in accepted["loc_a101"]
    assert ("AW-1", "   ") in accepted["loc_a101"]
    assert ("AW-2", "DE\r") in accepted["loc_a101"]
    assert sum(rejected.values()) == 10


def test_judged_lines_are_the_typed_and_the_quarantined_ones(spark):
    # Made-up lines: with and without quotes, empty fields at the end, and dates that are none.
    lines = ['NASAW1,2000-02-29,Male', '"NAS,AW2",2001-02-28,', "AW3,2001-02-29,M", "AW4,2001-2-28,M", "AW5,0001-01-01,M", "AW6,,", "AW7,2001-02-28", "AW8,2001-02-28,M,"]
    frame = spark.createDataFrame([("source_erp/cust_az12/a.csv", i, t) for i, t in enumerate(lines, 2)], "source_file string, line_no bigint, line string")
    rows = judged(parse_extracts(frame))
    found = {tuple(r) for r in judged_rows(rows, ENTITIES["cust_az12"]).collect()}
    assert found == {("NASAW1", dt.date(2000, 2, 29), "Male"), ("NAS,AW2", dt.date(2001, 2, 28), None), ("AW5", dt.date(1, 1, 1), "M"), ("AW6", None, None)}
    assert {r["line"][:3] for r in rows.where("accepted = 0").collect()} == {"AW3", "AW4", "AW7", "AW8"}
