"""Raw billing sheets: headers, samples, layouts and positional fields.

A raw sheet is ``(run_id, src_row, cells)`` with every cell as text (null for
an empty cell). Row 3 holds the headers and data starts at row 4. Fields are
picked by position per run, and the six amounts are either read at positions
85-90 or derived from cost components, depending on the sheet's width.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.config import (
    DERIVED_MAX_WIDTH,
    DERIVED_MIN_WIDTH,
    DIRECT_MIN_WIDTH,
    MAPPED_FIELDS,
    REQUIRED_FIELDS,
)
from ledgerflow.functions import clean_text, coerce_amount, is_missing_token
from ledgerflow.operators.accounts import DEFAULT_ACCOUNTS, Account

HEADER_ROW = 3
FIRST_DATA_ROW = 4
SAMPLE_ROWS = 3

# Defaults of the optional fields when the mapping does not place them; None
# means "the value of the named field of the same row".
OPTIONAL_DEFAULTS: dict[str, tuple[str | None, str | None]] = {
    "billed_status": ("Billed", None),
    "ic_code": ("UNKNOWN", None),
    "invoice_no": ("", None),
    "emp_no_ref": (None, "workday_id"),
    "cap_center_ref": (None, "cap_center"),
}


def header_cells(sheets: DataFrame) -> DataFrame:
    """Row 3 of every sheet, one row per position: (run_id, pos, header)."""
    return sheets.where(F.col("src_row") == F.lit(HEADER_ROW)).select(
        "run_id", F.posexplode("cells").alias("pos", "header"))


def sheet_widths(sheets: DataFrame) -> DataFrame:
    """Width of every sheet: the length of its header row."""
    return sheets.where(F.col("src_row") == F.lit(HEADER_ROW)).select(
        "run_id", F.size("cells").cast("int").alias("width"))


def layout_of(width: Column) -> Column:
    return (
        F.when(width >= F.lit(DIRECT_MIN_WIDTH), F.lit("direct"))
        .when((width >= F.lit(DERIVED_MIN_WIDTH)) & (width <= F.lit(DERIVED_MAX_WIDTH)), F.lit("derived"))
        .otherwise(F.lit("error"))
    )


def sheet_layouts(sheets: DataFrame) -> DataFrame:
    """Per sheet: width and whether amounts are read, derived, or the layout is wrong."""
    return sheet_widths(sheets).withColumn("layout", layout_of(F.col("width")))


def deduplicated_headers(sheets: DataFrame) -> DataFrame:
    """Header names made unique left to right: repeats get '_1', '_2', ...

    Missing headers read as 'nan'. A sheet has one header row of bounded
    width, so the window per (run, name) is small.
    """
    h = header_cells(sheets).withColumn(
        "text", F.when(is_missing_token("header"), F.lit("nan")).otherwise(F.col("header")))
    w = Window.partitionBy("run_id", "text").orderBy("pos")
    k = F.row_number().over(w) - F.lit(1)
    name = F.when(k == 0, F.col("text")).otherwise(F.concat(F.col("text"), F.lit("_"), k.cast("string")))
    return h.select("run_id", F.col("pos").cast("int").alias("pos"), name.alias("name"))


def data_rows(sheets: DataFrame) -> DataFrame:
    return sheets.where(F.col("src_row") >= F.lit(FIRST_DATA_ROW))


def sheet_samples(sheets: DataFrame) -> DataFrame:
    """The first three data rows of every sheet as (name, value) pairs."""
    rows = sheets.where(F.col("src_row").between(FIRST_DATA_ROW, FIRST_DATA_ROW + SAMPLE_ROWS - 1))
    cells = rows.select("run_id", "src_row", F.posexplode("cells").alias("pos", "cell"))
    value = F.when(is_missing_token("cell"), F.lit("")).otherwise(F.col("cell"))
    names = deduplicated_headers(sheets)
    return cells.select("run_id", "src_row", F.col("pos").cast("int").alias("pos"), value.alias("value")).join(
        names, ["run_id", "pos"]).select("run_id", "src_row", "pos", "name", "value")


def cell_at(pos: Column | int) -> Column:
    """The cell at a 0-based position, null when empty or beyond the row."""
    p = pos if isinstance(pos, Column) else F.lit(pos)
    return F.when(p.isNotNull() & (p >= 0), F.get(F.col("cells"), p))


def positional_fields(sheets: DataFrame, mapping: DataFrame) -> DataFrame:
    """The nine text fields of every data row at the run's resolved positions."""
    rows = data_rows(sheets).join(mapping.select("run_id", *MAPPED_FIELDS), "run_id")
    return rows.select("run_id", "src_row", *[cell_at(F.col(f)).alias(f) for f in MAPPED_FIELDS])


def with_optional_defaults(fields: DataFrame, mapping: DataFrame) -> DataFrame:
    """Fields the mapping does not place take their defaults."""
    placed = mapping.select("run_id", *[F.col(f).isNotNull().alias(f"_has_{f}") for f in OPTIONAL_DEFAULTS])
    out = fields.join(placed, "run_id")
    cols = []
    for f in MAPPED_FIELDS:
        if f in REQUIRED_FIELDS:
            cols.append(F.col(f))
            continue
        literal, source = OPTIONAL_DEFAULTS[f]
        default = F.lit(literal) if source is None else F.col(source)
        cols.append(F.when(F.col(f"_has_{f}"), F.col(f)).otherwise(default).alias(f))
    return out.select("run_id", "src_row", *cols)


def derived_dimensions(fields: DataFrame, widths: DataFrame) -> DataFrame:
    """On narrow sheets: status 'Billed', IC code and invoice from fixed positions
    when the sheet is wide enough, and both references from the row's id fields.

    ``fields`` must carry ``cells`` and the mapped ``workday_id``/``cap_center``.
    """
    w = F.col("width")
    return fields.join(widths, "run_id").select(
        "run_id", "src_row",
        F.lit("Billed").alias("billed_status"),
        F.when(w > 80, F.get(F.col("cells"), F.lit(80))).otherwise(F.lit("UNKNOWN")).alias("ic_code"),
        F.when(w > 82, F.get(F.col("cells"), F.lit(82))).otherwise(F.lit("")).alias("invoice_no"),
        F.col("workday_id").alias("emp_no_ref"),
        F.col("cap_center").alias("cap_center_ref"),
    )


def component_value(pos: int) -> Column:
    """A cost component cell as a number: 0 when null, beyond the row, or unparsable."""
    return coerce_amount(clean_text(F.get(F.col("cells"), F.lit(pos))))


def derived_amount(account: Account) -> Column:
    """Sum of an account's components, added left to right as doubles."""
    terms = [component_value(p) for p in account.derived_from]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total


def direct_amount(account: Account) -> Column:
    return coerce_amount(clean_text(F.get(F.col("cells"), F.lit(account.direct_pos))))


def amount_lines(rows: DataFrame, accounts: Sequence[Account], how: str) -> DataFrame:
    """One row per data row and account with the direct or derived amount."""
    make = derived_amount if how == "derived" else direct_amount
    items = [F.struct(F.lit(a.gl_pos).alias("gl_pos"), F.lit(a.gl_code).alias("account"),
                      make(a).alias("amount")) for a in accounts]
    return rows.select("run_id", "src_row", F.inline(F.array(*items)))


def derived_gl_amounts(sheets: DataFrame, accounts: Sequence[Account] = DEFAULT_ACCOUNTS) -> DataFrame:
    """The six amounts of every data row of 'derived' sheets."""
    layouts = sheet_layouts(sheets).where(F.col("layout") == F.lit("derived")).select("run_id")
    rows = data_rows(sheets).join(layouts, "run_id", "left_semi")
    out = amount_lines(rows, accounts, "derived")
    return out.select("run_id", "src_row", F.col("gl_pos").cast("int"), F.col("account").cast("int"), "amount")


def direct_vs_derived(sheets: DataFrame, accounts: Sequence[Account] = DEFAULT_ACCOUNTS) -> DataFrame:
    """On 'direct' sheets, rows whose stated amount differs from its components' sum."""
    layouts = sheet_layouts(sheets).where(F.col("layout") == F.lit("direct")).select("run_id")
    rows = data_rows(sheets).join(layouts, "run_id", "left_semi")
    items = [F.struct(F.lit(a.gl_code).alias("account"), direct_amount(a).alias("direct"),
                      derived_amount(a).alias("derived")) for a in accounts]
    out = rows.select("run_id", "src_row", F.inline(F.array(*items)))
    return out.where(F.abs(F.col("direct") - F.col("derived")) >= F.lit(0.01)).select(
        "run_id", "src_row", F.col("account").cast("int"), "direct", "derived")
