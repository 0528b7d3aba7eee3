"""Parsing of raw CSV extract lines into typed bronze rows.

Input rows are (source_file, line_no, line): one physical line of an extract file each. A file's
entity is the second segment of its path (`source_crm/cust_info/extract_000.csv` is `cust_info`).

Rules for every entity: line 1 is the header and is skipped; one trailing carriage return is dropped;
lines then empty are skipped. Fields split at commas. A field wrapped in double quotes may hold commas
and loses its quotes (a doubled quote inside stands for one quote); any other quote is plain text. An
empty field is NULL. A line is accepted only
when it has the entity's field count, every number parses within its type's range, every date is a
real calendar date written yyyy-MM-dd, and no text field exceeds 50 characters. Text is kept as
written. Rejected lines go to quarantine with their original text.

All of this is built-in column expressions (one expression for the fields, `transform`, `try_cast`), so it
runs in generated code on the executors and splits with the input files.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Longest text the bronze tables accept, in characters.
TEXT_LIMIT = 50

# A comma and the field behind it: text in double quotes up to the next comma or the end, or else
# everything before the next comma. Possessive, so that a line full of quotes takes no stack.
_FIELD = r',(?:"[^"]*+(?:""[^"]*+)*+"(?=,|\z)|[^,]*+)'
_INTEGER = r"^-?[0-9]+\z"
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


@dataclass(frozen=True)
class Field:
    name: str
    kind: str  # "text", "bigint", "int", "date"
    required: bool = False


@dataclass(frozen=True)
class Entity:
    entity: str
    prefix: str
    table: str
    fields: tuple[Field, ...]


def _f(name: str, kind: str = "text", required: bool = False) -> Field:
    return Field(name, kind, required)


ENTITIES: dict[str, Entity] = {
    e.entity: e
    for e in [
        Entity("cust_info", "source_crm/cust_info/", "crm_cust_info", (
            _f("cst_id", "bigint", True), _f("cst_key"), _f("cst_firstname"), _f("cst_lastname"),
            _f("cst_marital_status"), _f("cst_gndr"), _f("cst_create_date", "date", True),
        )),
        Entity("prd_info", "source_crm/prd_info/", "crm_prd_info", (
            _f("prd_id", "bigint", True), _f("prd_key"), _f("prd_nm"), _f("prd_cost", "int"), _f("prd_line"),
            _f("prd_start_dt", "date"), _f("prd_end_dt", "date"),
        )),
        Entity("sales_details", "source_crm/sales_details/", "crm_sales_details", (
            _f("sls_ord_num"), _f("sls_prd_key"), _f("sls_cust_id", "bigint"), _f("sls_order_dt", "int"),
            _f("sls_ship_dt", "int"), _f("sls_due_dt", "int"), _f("sls_sales", "int"),
            _f("sls_quantity", "int"), _f("sls_price", "int"),
        )),
        Entity("cust_az12", "source_erp/cust_az12/", "erp_cust_az12", (
            _f("cid"), _f("bdate", "date"), _f("gen"),
        )),
        Entity("loc_a101", "source_erp/loc_a101/", "erp_loc_a101", (_f("cid"), _f("cntry"))),
        Entity("px_cat_g1v2", "source_erp/px_cat_g1v2/", "erp_px_cat_g1v2", (
            _f("id"), _f("cat"), _f("subcat"), _f("maintenance"),
        )),
    ]
}


def _without_cr(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)


def _unquote(f: Column) -> Column:
    inner = f.substr(F.lit(2), F.length(f) - 2)
    return F.when(f.startswith('"') & f.endswith('"') & (F.length(f) >= 2), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(f)


def _split_fields(body: Column) -> Column:
    """Fields of a line, without their quotes, and empty text as NULL. Few lines have quotes and need the pattern."""
    fields = F.regexp_extract_all(F.concat(F.lit(","), body), F.lit(_FIELD), F.lit(0))
    quoted = F.transform(fields, lambda f: F.nullif(_unquote(f.substr(F.lit(2), F.length(f))), F.lit("")))
    return F.when(body.contains('"'), quoted).otherwise(F.transform(F.split(body, ","), lambda f: F.nullif(f, F.lit(""))))


def parse_extracts(lines: DataFrame) -> DataFrame:
    """Split every data line into fields.

    Output: entity, source_file, line_no, line (original text), fields (array of NULL-or-text).
    Headers and lines empty after dropping one carriage return are left out. Further columns of `lines`
    are kept.
    """
    more = [c for c in lines.columns if c not in ("source_file", "line_no", "line")]
    return (
        lines.where(F.col("line_no") != 1)
        .withColumn("_body", _without_cr(F.col("line")))
        .where(F.col("_body") != "")
        .select(
            F.get(F.split(F.col("source_file"), "/"), 1).alias("entity"),
            "source_file",
            "line_no",
            "line",
            _split_fields(F.col("_body")).alias("fields"),
            *more,
        )
    )


def _valid(raw: Column, field: Field) -> Column:
    """True when the text of a field can be its value."""
    if field.kind == "text":
        return F.coalesce(F.length(raw) <= TEXT_LIMIT, F.lit(True))
    ok = raw.rlike(_ISO_DATE if field.kind == "date" else _INTEGER) & raw.try_cast(field.kind).isNotNull()
    return F.when(raw.isNull(), F.lit(not field.required)).otherwise(ok)


def accepted(entity: Entity, fields: Column | None = None) -> Column:
    """True when the split line (column `fields` unless given) is a valid row of `entity`."""
    fields = F.col("fields") if fields is None else fields
    ok = F.size(fields) == len(entity.fields)
    for i, field in enumerate(entity.fields):
        ok = ok & _valid(F.get(fields, i), field)
    return ok


def typed_rows(parsed: DataFrame, entity: Entity, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed bronze rows of the accepted lines of `entity` in `parsed`, behind the columns `keep`."""
    return _typed(parsed.where(accepted(entity)), entity).select(*keep, *[f.name for f in entity.fields])


def _typed(rows: DataFrame, entity: Entity) -> DataFrame:
    values = {f.name: F.get("fields", F.lit(i)) for i, f in enumerate(entity.fields)}
    return rows.withColumns({f.name: values[f.name] if f.kind == "text" else values[f.name].try_cast(f.kind) for f in entity.fields})


def judged(parsed: DataFrame) -> DataFrame:
    """`parsed` with `accepted`: 1 for a valid row of its entity, 0 for a line to quarantine."""
    return parsed.withColumn("accepted", _accepted_by_entity().cast("int"))


def judged_rows(rows: DataFrame, entity: Entity) -> DataFrame:
    """`typed_rows` of lines that are judged already."""
    return _typed(rows.where((F.col("entity") == entity.entity) & (F.col("accepted") == 1)), entity).select(*[f.name for f in entity.fields])


def _accepted_by_entity() -> Column:
    ok = F.lit(False)
    for e in ENTITIES.values():
        ok = F.when(F.col("entity") == e.entity, accepted(e)).otherwise(ok)
    return ok


def quarantined(parsed: DataFrame) -> DataFrame:
    """Rejected lines of every entity: source_file, line_no and the original line."""
    return parsed.where(~_accepted_by_entity()).select("source_file", "line_no", "line")


def parse_entity(lines: DataFrame, entity: str) -> DataFrame:
    """Split the lines of one entity's files; the path prefix filter reaches the Parquet scan."""
    e = ENTITIES[entity]
    return parse_extracts(lines.where(F.col("source_file").startswith(e.prefix)))
