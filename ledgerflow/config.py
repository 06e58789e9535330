"""Posting settings, account list and upload format of the journal builder.

Everything that the journal format fixes lives here as plain values, so the
rest of the package builds Spark expressions from one place.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# The six GL accounts in emission order: (gl_pos, billing column, GL code,
# meaning, direct sheet position, sheet positions summed when derived).
GL_ACCOUNTS: tuple[tuple[int, str, int, str, int, tuple[int, ...]], ...] = (
    (0, "gl_742234", 742234, "Payroll", 85, (14, 16, 19, 20, 21, 22, 23)),
    (1, "gl_742238", 742238, "Manager cost", 86, (26, 30)),
    (2, "gl_742235", 742235, "Leadership cost", 87, (25,)),
    (3, "gl_742236", 742236, "Desk cost", 88, (35,)),
    (4, "gl_742237", 742237, "Retirals", 89, (17, 18)),
    (5, "gl_842028", 842028, "Mark-up", 90, (34, 36)),
)
GL_COLUMNS: tuple[str, ...] = tuple(a[1] for a in GL_ACCOUNTS)
GL_CODES: tuple[int, ...] = tuple(a[2] for a in GL_ACCOUNTS)

# Text columns of the typed billing table, in table order.
BILLING_TEXT_COLUMNS: tuple[str, ...] = (
    "workday_id", "emp_no", "emp_name", "cap_center", "client", "legal_entity",
    "classification", "billed_status", "ic_code", "customer_code", "invoice_no",
    "emp_no_ref", "cap_center_ref", "total_billable",
)
BILLING_VALUE_COLUMNS: tuple[str, ...] = BILLING_TEXT_COLUMNS + GL_COLUMNS

# Spreadsheet missing-value tokens read as empty cells (matched exactly,
# before any trimming); the empty string is one of them.
MISSING_TOKENS: tuple[str, ...] = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

# Characters removed by Unicode-aware stripping at both ends of a value:
# space, tab, LF, VT, FF, CR, U+001C-U+001F, U+0085, U+00A0, U+1680,
# U+2000-U+200A, U+2028, U+2029, U+202F, U+205F, U+3000.
WHITESPACE: str = (
    " \t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# A number as the amount parser accepts it: optional sign, digits with an
# optional point and digits (or a point and digits), optional exponent.
NUMBER_PATTERN: str = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Standard sheet positions of the nine text fields (0-based), in field order.
MAPPED_FIELDS: tuple[str, ...] = (
    "workday_id", "cap_center", "legal_entity", "classification", "billed_status",
    "ic_code", "invoice_no", "emp_no_ref", "cap_center_ref",
)
REQUIRED_FIELDS: tuple[str, ...] = ("workday_id", "cap_center", "legal_entity", "classification")
STANDARD_POSITIONS: dict[str, int] = {
    "workday_id": 0, "cap_center": 6, "legal_entity": 41, "classification": 42,
    "billed_status": 79, "ic_code": 80, "invoice_no": 82, "emp_no_ref": 83,
    "cap_center_ref": 84,
}

# Fixed sheet positions of the script rules' text fields (0-based); the six
# amounts follow at the accounts' direct positions.
SCRIPT_POSITIONS: dict[str, int] = {
    "workday_id": 0, "emp_no": 1, "emp_name": 2, "cap_center": 6, "total_billable": 37,
    "client": 38, "source_cost_center": 40, "legal_entity": 41, "classification": 42,
    "billed_status": 79, "ic_code": 80, "customer_code": 81, "invoice_no": 82,
    "emp_no_ref": 83, "cap_center_ref": 84,
}

# Sheet widths: amounts are read at 85-90 from this width on, derived from
# cost components for widths in [DERIVED_MIN_WIDTH, DERIVED_MAX_WIDTH].
DIRECT_MIN_WIDTH = 91
DERIVED_MIN_WIDTH = 43
DERIVED_MAX_WIDTH = 85

# Lines per voucher, offset line included; details per voucher is one less.
MAX_LINES_PER_VOUCHER = 999
DETAILS_PER_VOUCHER = MAX_LINES_PER_VOUCHER - 1
OFFSET_ACCOUNT = 500003
DETAIL_POSTING_KEY = "50"
OFFSET_POSTING_KEY = "40"
BALANCE_TOLERANCE = "0.05"

# Rows per worksheet in the upload format.
SHEET_MAX_ROWS = 1_048_576

# The 37 columns of the upload sheet, in sheet order (spellings are part of
# the format).
UPLOAD_COLUMNS: tuple[str, ...] = (
    "Reference", "Document Date", "Document Type", "Company Code", "Posting Date",
    "Reference.1", "Document Header Text", "Currency", "Exchange rate", "Amount",
    "Posting Key", "Account", "Special G/L ind.", "Cost Center", "Internal Order",
    "Profit Center", "Business Area", "Assignment Number (20)", "Item Text (50)",
    "Ref Key 1", "Ref Key 2", "Ref Key 3 (20)", "Material", "Trading Partner",
    "Tax Code", "Withholding tax code", "Withholding tax base amount in document currency",
    "Customer", "Contracts", "Revenue Period", "Core Consultant", "Revenue Month",
    "Reversal Date", "LEDGER", "WT CODE1", "WT Amount", "Inovice Receipt Date",
)

# Text of the label row above the column names; None marks an empty cell and
# the markers "{date}", "{header}" and "{company}" take the run's settings.
UPLOAD_LABELS: tuple[str | None, ...] = (
    "Unique S.No.", "{date}", "{doc_type}", "{company}", "{date}",
    "Invoice No.", "{header}", None, None, "Amount",
    "Based on the formula", "GL Codes", None, "Standard", None, "Standard", None,
    "Invoice No.", "{header}", "IC Code", "Capablity Center", "EmpNo.",
    None, None, None, None, None, None, None, None, None, None, None, None, None, None,
    "{date}",
)

HEADER_TEXT_PREFIX = "Revenue Reclass "
EXPORT_PREFIX = "SAP_JV_Upload_"
EXPORT_SUFFIX = ".xlsx"


@dataclass(frozen=True)
class RunDefaults:
    """Settings used for a run whose own value is unset."""

    profile: str = "engine"
    month_label: str = "Feb'26"
    month_end_date: str = "28022026"
    company_code: int = 6000
    currency: str = "INR"
    doc_type: str = "SA"
    cost_center: str = "682490C510"
    profit_center: str = "682490C5"


@dataclass(frozen=True)
class JournalRules:
    """The options in which the two rule sets differ.

    ``engine`` is the documented rule set; ``script`` is the console rule set
    with validation. Both share the filters, batching and serial numbering.
    """

    name: str
    require_invoice: bool
    ref_fallback: bool
    skip_small: bool
    rounding: str  # "half_up" or "binary"
    detail_ic_from_row: bool
    sort_key: str = field(default="workday_id")


ENGINE = JournalRules(
    name="engine", require_invoice=False, ref_fallback=False, skip_small=True,
    rounding="half_up", detail_ic_from_row=False, sort_key="workday_id",
)
SCRIPT = JournalRules(
    name="script", require_invoice=True, ref_fallback=True, skip_small=False,
    rounding="binary", detail_ic_from_row=True, sort_key="emp_no_ref",
)
PROFILES: dict[str, JournalRules] = {"engine": ENGINE, "script": SCRIPT}
