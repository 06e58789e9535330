"""Reference SQL (DuckDB dialect) for the raw-sheet queries, used by tests.

The statements read the view ``sheet_rows`` (cells are 1-based lists in
DuckDB, 0-based positions in the results).
"""

from __future__ import annotations

from ledgerflow.config import GL_ACCOUNTS, MAPPED_FIELDS, MISSING_TOKENS, REQUIRED_FIELDS, STANDARD_POSITIONS
from ledgerflow.plans.journal_sql import _WS, _sql_text, amount_sql, clean_sql, journal_sql

_TOKENS = ", ".join(_sql_text(t) for t in MISSING_TOKENS)

HEADER_CELLS_SQL = """
SELECT run_id, CAST(p - 1 AS INTEGER) AS pos, cells[p] AS header
FROM sheet_rows, range(1, len(cells) + 1) t(p) WHERE src_row = 3
"""

HEADER_DEDUP_SQL = f"""
WITH h AS (SELECT run_id, pos, CASE WHEN header IS NULL OR header IN ({_TOKENS}) THEN 'nan' ELSE header END AS text
           FROM ({HEADER_CELLS_SQL})),
k AS (SELECT *, row_number() OVER (PARTITION BY run_id, text ORDER BY pos) - 1 AS k FROM h)
SELECT run_id, pos, CASE WHEN k = 0 THEN text ELSE text || '_' || CAST(k AS VARCHAR) END AS name FROM k
"""

LAYOUTS_SQL = """
SELECT run_id, CAST(len(cells) AS INTEGER) AS width,
       CASE WHEN len(cells) >= 91 THEN 'direct' WHEN len(cells) BETWEEN 43 AND 85 THEN 'derived' ELSE 'error' END
       AS layout
FROM sheet_rows WHERE src_row = 3
"""

SHEET_SAMPLE_SQL = f"""
WITH cells AS (SELECT run_id, src_row, CAST(p - 1 AS INTEGER) AS pos, cells[p] AS cell
               FROM sheet_rows, range(1, len(cells) + 1) t(p) WHERE src_row BETWEEN 4 AND 6)
SELECT c.run_id, c.src_row, c.pos, n.name,
       CASE WHEN c.cell IS NULL OR c.cell IN ({_TOKENS}) THEN '' ELSE c.cell END AS value
FROM cells c JOIN ({HEADER_DEDUP_SQL}) n USING (run_id, pos)
"""


def _component(pos: int) -> str:
    return amount_sql(clean_sql(f"cells[{pos + 1}]"))


def _derived(account) -> str:
    return " + ".join(_component(p) for p in account[5])


DERIVED_AMOUNTS_SQL = " UNION ALL ".join(
    f"SELECT run_id, src_row, {a[0]} AS gl_pos, {a[2]} AS account, {_derived(a)} AS amount "
    f"FROM sheet_rows WHERE src_row >= 4 AND run_id IN (SELECT run_id FROM ({LAYOUTS_SQL}) WHERE layout = 'derived')"
    for a in GL_ACCOUNTS
)

DERIVED_VS_DIRECT_SQL = "SELECT * FROM (" + " UNION ALL ".join(
    f"SELECT run_id, src_row, {a[2]} AS account, {_component(a[4])} AS direct, {_derived(a)} AS derived "
    f"FROM sheet_rows WHERE src_row >= 4 AND run_id IN (SELECT run_id FROM ({LAYOUTS_SQL}) WHERE layout = 'direct')"
    for a in GL_ACCOUNTS
) + ") WHERE abs(direct - derived) >= 0.01"


# Discovery replies and the resolved mapping ----------------------------------

_FENCE = _sql_text(r"(?s)^```(?:json)?\s*(.*?)\s*```$")


def _present(f: str) -> str:
    return f"(is_object AND json_type(body, '$.{f}') IS NOT NULL)"


def _valid(f: str) -> str:
    return (f"(is_object AND coalesce(json_type(body, '$.{f}') IN ('UBIGINT', 'BIGINT') AND "
            f"TRY_CAST(json_extract_string(body, '$.{f}') AS BIGINT) BETWEEN 0 AND width - 1, false))")


REPLY_AUDIT_SQL = f"""
WITH wb AS (SELECT run_id, discovery FROM billing_runs WHERE source_kind = 'workbook'),
att AS (SELECT run_id, count(*) AS attempts FROM mapping_replies GROUP BY run_id),
best AS (SELECT run_id, reply_text FROM (
           SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY attempt DESC, requested_at DESC) AS k
           FROM mapping_replies WHERE status = 'ok' AND reply_text IS NOT NULL) WHERE k = 1),
w AS (SELECT run_id, CAST(len(cells) AS INTEGER) AS width FROM sheet_rows WHERE src_row = 3),
x AS (SELECT wb.run_id, wb.discovery, coalesce(att.attempts, 0) AS attempts, best.reply_text, w.width,
             trim(best.reply_text, {_WS}) AS stripped
      FROM wb LEFT JOIN att USING (run_id) LEFT JOIN best USING (run_id) LEFT JOIN w USING (run_id)),
y AS (SELECT *, CASE WHEN regexp_matches(stripped, {_FENCE})
                     THEN trim(regexp_extract(stripped, {_FENCE}, 1), {_WS}) ELSE stripped END AS body FROM x),
z AS (SELECT *, coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false) AS is_object FROM y),
o AS (SELECT *, CASE WHEN NOT discovery THEN 'not_asked'
                     WHEN reply_text IS NULL THEN 'no_reply'
                     WHEN NOT is_object THEN 'not_json'
                     WHEN NOT ({' AND '.join(_present(f) for f in REQUIRED_FIELDS)}) THEN 'missing_field'
                     WHEN NOT ({' AND '.join(f"(NOT {_present(f)} OR {_valid(f)})" for f in MAPPED_FIELDS)})
                          THEN 'bad_position'
                     ELSE 'used' END AS outcome FROM z)
SELECT run_id, attempts, outcome, outcome = 'used' AS used, width,
       {', '.join(f"CASE WHEN outcome = 'used' THEN TRY_CAST(json_extract_string(body, '$.{f}') AS INTEGER) "
                  f"ELSE {STANDARD_POSITIONS[f]} END AS {f}" for f in MAPPED_FIELDS)}
FROM o
"""

MAPPING_AUDIT_SQL = f"SELECT run_id, attempts, outcome, used FROM ({REPLY_AUDIT_SQL})"
MAPPING_SQL = (f"SELECT run_id, CASE WHEN used THEN 'reply' ELSE 'fallback' END AS source, "
               f"{', '.join(MAPPED_FIELDS)} FROM ({REPLY_AUDIT_SQL})")

POSITIONAL_SQL = f"""
SELECT s.run_id, s.src_row, {', '.join(f"s.cells[m.{f} + 1] AS {f}" for f in MAPPED_FIELDS)}
FROM sheet_rows s JOIN ({MAPPING_SQL}) m USING (run_id) WHERE s.src_row >= 4
"""

_DEFAULTS = {"billed_status": "'Billed'", "ic_code": "'UNKNOWN'", "invoice_no": "''",
             "emp_no_ref": "p.workday_id", "cap_center_ref": "p.cap_center"}
DEFAULTS_SQL = f"""
SELECT p.run_id, p.src_row, {', '.join(
    f"p.{f}" if f not in _DEFAULTS else f"CASE WHEN m.{f} IS NULL THEN {_DEFAULTS[f]} ELSE p.{f} END AS {f}"
    for f in MAPPED_FIELDS)}
FROM ({POSITIONAL_SQL}) p JOIN ({MAPPING_SQL}) m USING (run_id)
"""

DERIVED_DIMENSIONS_SQL = f"""
SELECT p.run_id, p.src_row, 'Billed' AS billed_status,
       CASE WHEN l.width > 80 THEN s.cells[81] ELSE 'UNKNOWN' END AS ic_code,
       CASE WHEN l.width > 82 THEN s.cells[83] ELSE '' END AS invoice_no,
       p.workday_id AS emp_no_ref, p.cap_center AS cap_center_ref
FROM ({POSITIONAL_SQL}) p JOIN sheet_rows s USING (run_id, src_row) JOIN ({LAYOUTS_SQL}) l USING (run_id)
WHERE l.layout = 'derived'
"""

_WORKBOOK_BILLING = f"""
(SELECT d.run_id, d.src_row, d.workday_id, d.cap_center, d.legal_entity, d.classification,
        CASE WHEN l.layout = 'derived' THEN 'Billed' ELSE d.billed_status END AS billed_status,
        CASE WHEN l.layout = 'derived' THEN (CASE WHEN l.width > 80 THEN s.cells[81] ELSE 'UNKNOWN' END)
             ELSE d.ic_code END AS ic_code,
        CASE WHEN l.layout = 'derived' THEN (CASE WHEN l.width > 82 THEN s.cells[83] ELSE '' END)
             ELSE d.invoice_no END AS invoice_no,
        CASE WHEN l.layout = 'derived' THEN d.workday_id ELSE d.emp_no_ref END AS emp_no_ref,
        CASE WHEN l.layout = 'derived' THEN d.cap_center ELSE d.cap_center_ref END AS cap_center_ref,
        {', '.join(f"CASE WHEN l.layout = 'derived' THEN CAST({_derived(a)} AS VARCHAR) "
                   f"ELSE s.cells[{a[4] + 1}] END AS {a[1]}" for a in GL_ACCOUNTS)}
 FROM ({DEFAULTS_SQL}) d JOIN sheet_rows s USING (run_id, src_row) JOIN ({LAYOUTS_SQL}) l USING (run_id)
 WHERE l.layout <> 'error')
"""

WORKBOOK_JOURNAL_SQL = journal_sql("engine", _WORKBOOK_BILLING)

QUARANTINE_SQL = f"""
WITH a AS (SELECT run_id, outcome FROM ({REPLY_AUDIT_SQL})),
n AS (SELECT run_id, count(*) AS data_rows FROM sheet_rows WHERE src_row >= 4 GROUP BY run_id),
j AS (SELECT a.run_id, l.width, l.layout, a.outcome, coalesce(n.data_rows, 0) AS data_rows,
             coalesce(l.layout = 'error', true) AS err,
             a.outcome IN ('not_json', 'missing_field', 'bad_position', 'no_reply') AS rejected
      FROM a LEFT JOIN ({LAYOUTS_SQL}) l USING (run_id) LEFT JOIN n USING (run_id))
SELECT run_id, width, layout, outcome AS reply_outcome,
       CASE WHEN err AND rejected THEN 'layout_error_and_reply_rejected' WHEN err THEN 'layout_error'
            ELSE 'reply_rejected' END AS reason,
       CAST(data_rows AS BIGINT) AS data_rows, CAST(CASE WHEN err THEN data_rows ELSE 0 END AS BIGINT) AS withheld_rows
FROM j WHERE err OR rejected
"""
