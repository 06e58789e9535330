"""Reference SQL (DuckDB dialect) for the step and run queries, used by tests.

Each statement restates one rule over the views ``billing_lines`` and
``billing_runs``, with the same cleaning and parsing expressions as the
journal statements.
"""

from __future__ import annotations

from ledgerflow.config import BILLING_VALUE_COLUMNS, GL_ACCOUNTS, MISSING_TOKENS
from ledgerflow.plans.journal_sql import (
    BINARY_SQL,
    ENGINE_KEEP,
    HALF_UP_SQL,
    SCRIPT_KEEP,
    _sql_text,
    amount_sql,
    clean_sql,
    parsed_sql,
)

_TOKENS = ", ".join(_sql_text(t) for t in MISSING_TOKENS)


def _clean_all(source: str = "billing_lines") -> str:
    cols = ", ".join(f"{clean_sql(c)} AS {c}" for c in BILLING_VALUE_COLUMNS)
    return f"SELECT run_id, src_row, {cols} FROM {source}"


NORMALIZED_BILLING_SQL = "SELECT run_id, src_row, " + ", ".join(
    f"CASE WHEN {c} IS NULL OR {c} IN ({_TOKENS}) THEN '' ELSE {c} END AS {c}" for c in BILLING_VALUE_COLUMNS
) + " FROM billing_lines"

CLEAN_BILLING_SQL = _clean_all()

COERCED_AMOUNTS_SQL = " UNION ALL ".join(
    f"SELECT run_id, src_row, {pos} AS gl_pos, {code} AS account, {col} AS raw_text, "
    f"{amount_sql(clean_sql(col))} AS amount, {parsed_sql(clean_sql(col))} AS parsed FROM billing_lines"
    for pos, col, code, *_ in GL_ACCOUNTS
)

BLANK_ID_DROP_SQL = f"SELECT run_id, src_row, workday_id FROM ({CLEAN_BILLING_SQL}) WHERE workday_id <> ''"

KEPT_ROWS_SQL = (f"SELECT run_id, src_row, invoice_no, workday_id, ic_code FROM ({CLEAN_BILLING_SQL}) "
                 f"WHERE {ENGINE_KEEP}")

SCRIPT_KEPT_ROWS_SQL = (f"SELECT run_id, src_row, invoice_no, workday_id FROM ({CLEAN_BILLING_SQL}) "
                        f"WHERE {SCRIPT_KEEP}")

EMPLOYEE_REF_FALLBACK_SQL = f"""
SELECT run_id, src_row,
       CASE WHEN emp_no_ref IN ('', 'nan', 'None', 'NaN') THEN workday_id ELSE emp_no_ref END AS emp_no_ref,
       emp_no_ref IN ('', 'nan', 'None', 'NaN') AS from_workday
FROM ({CLEAN_BILLING_SQL}) WHERE {SCRIPT_KEEP}
"""

BILLING_ORDER_SQL = f"""
SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY invoice_no, workday_id, src_row) AS row_rank,
       src_row, invoice_no, workday_id
FROM ({CLEAN_BILLING_SQL}) WHERE {ENGINE_KEEP}
"""

_KEPT_LINES = " UNION ALL ".join(
    f"SELECT run_id, src_row, invoice_no, {pos} AS gl_pos, {code} AS account, {amount_sql(col)} AS amount "
    f"FROM ({CLEAN_BILLING_SQL}) WHERE {{keep}}"
    for pos, col, code, *_ in GL_ACCOUNTS
)

UNPIVOT_SQL = _KEPT_LINES.format(keep=ENGINE_KEEP)
SKIP_SMALL_SQL = f"SELECT * FROM ({UNPIVOT_SQL}) WHERE abs(amount) >= 0.01"
HALF_UP_CENTS_SQL = f"SELECT run_id, src_row, gl_pos, amount, {HALF_UP_SQL} AS cents FROM ({SKIP_SMALL_SQL})"
BINARY_CENTS_SQL = (f"SELECT run_id, src_row, gl_pos, amount, {BINARY_SQL} AS cents "
                    f"FROM ({_KEPT_LINES.format(keep=SCRIPT_KEEP)})")

INVOICE_IC_SQL = f"""
SELECT run_id, invoice_no, first(ic_code ORDER BY workday_id, src_row) AS ic_code
FROM ({CLEAN_BILLING_SQL}) WHERE {ENGINE_KEEP} GROUP BY run_id, invoice_no
"""

RUN_SETTINGS_SQL = """
SELECT run_id, coalesce(profile, 'engine') AS profile, coalesce(month_label, 'Feb''26') AS month_label,
       coalesce(month_end_date, '28022026') AS month_end_date, coalesce(company_code, 6000) AS company_code,
       coalesce(currency, 'INR') AS currency, coalesce(doc_type, 'SA') AS doc_type,
       coalesce(cost_center, '682490C510') AS cost_center, coalesce(profit_center, '682490C5') AS profit_center,
       'Revenue Reclass ' || coalesce(month_label, 'Feb''26') AS header_text
FROM billing_runs
"""

EXPORT_NAMES_SQL = """
SELECT run_id, 'SAP_JV_Upload_' || replace(replace(coalesce(month_label, 'Feb''26'), '''', ''), ' ', '_')
       || '.xlsx' AS file_name
FROM billing_runs
"""

RUN_REGISTRY_SQL = """
SELECT run_id, entity, period, version, received_at,
       CAST(floor(date_diff('microsecond', CAST(CAST(period || '-01' AS DATE) + INTERVAL 1 MONTH AS TIMESTAMP),
                            received_at) / 86400000000.0) AS INTEGER) AS days_late,
       max(version) OVER (PARTITION BY entity, period) > version AS superseded
FROM billing_runs
"""

EMPTY_RUNS_SQL = f"""
WITH c AS ({CLEAN_BILLING_SQL}),
stats AS (
  SELECT run_id, count(*) AS loaded, count(*) FILTER (WHERE {ENGINE_KEEP}) AS kept,
         sum(CASE WHEN {ENGINE_KEEP} THEN """ + " + ".join(
    f"CAST(abs({amount_sql(col)}) >= 0.01 AS INTEGER)" for _, col, *_ in GL_ACCOUNTS) + f""" ELSE 0 END) AS lines
  FROM c GROUP BY run_id)
SELECT r.run_id, CASE WHEN s.run_id IS NULL THEN 'no_rows' WHEN s.kept = 0 THEN 'all_filtered'
                      ELSE 'no_lines' END AS reason
FROM billing_runs r LEFT JOIN stats s USING (run_id)
WHERE r.source_kind = 'table' AND (s.run_id IS NULL OR s.kept = 0 OR s.lines = 0)
"""

UNPARSABLE_AMOUNTS_SQL = " UNION ALL ".join(
    f"SELECT run_id, {code} AS account, {col} AS clean_text, count(*) AS occurrences "
    f"FROM ({CLEAN_BILLING_SQL}) WHERE {ENGINE_KEEP} AND {col} <> '' AND NOT {parsed_sql(col)} "
    f"GROUP BY run_id, {col}"
    for pos, col, code, *_ in GL_ACCOUNTS
)

TOTAL_BILLABLE_CHECK_SQL = f"""
SELECT run_id, src_row, amount_sum, total_billable, amount_sum - total_billable AS difference FROM (
  SELECT run_id, src_row, """ + " + ".join(amount_sql(col) for _, col, *_ in GL_ACCOUNTS) + f""" AS amount_sum,
         {amount_sql('total_billable')} AS total_billable
  FROM ({CLEAN_BILLING_SQL}) WHERE {ENGINE_KEEP})
WHERE abs(amount_sum - total_billable) >= 0.01
"""

_VALUES = ", ".join(BILLING_VALUE_COLUMNS)
DUPLICATE_CHARGES_SQL = f"""
SELECT run_id, min(src_row) AS first_src_row, workday_id, invoice_no, count(*) AS n_rows,
       list(src_row ORDER BY src_row) AS src_rows
FROM ({CLEAN_BILLING_SQL}) WHERE {ENGINE_KEEP}
GROUP BY run_id, {_VALUES} HAVING count(*) >= 2
"""

STAGE_COUNTS_SQL = f"""
WITH c AS ({CLEAN_BILLING_SQL}),
per_row AS (
  SELECT run_id, invoice_no, workday_id = '' AS blank_id, {ENGINE_KEEP} AS kept,
         """ + " + ".join(f"CAST(abs({amount_sql(col)}) >= 0.01 AS INTEGER)" for _, col, *_ in GL_ACCOUNTS) + """ AS lines,
         """ + " + ".join(f"CAST({amount_sql(col)} < 0 AS INTEGER)" for _, col, *_ in GL_ACCOUNTS) + """ AS negative,
         """ + " + ".join(f"CAST({col} <> '' AND NOT {parsed_sql(col)} AS INTEGER)" for _, col, *_ in GL_ACCOUNTS) + f"""
         AS unparsable
  FROM c),
inv AS (SELECT run_id, invoice_no, count(*) AS rows, count(*) FILTER (WHERE blank_id) AS blank,
               count(*) FILTER (WHERE kept) AS kept,
               sum(CASE WHEN kept THEN lines ELSE 0 END) AS lines,
               sum(CASE WHEN kept THEN negative ELSE 0 END) AS negative,
               sum(CASE WHEN kept THEN unparsable ELSE 0 END) AS unparsable
        FROM per_row GROUP BY run_id, invoice_no),
per_run AS (SELECT run_id, sum(rows) AS rows_loaded, sum(blank) AS rows_blank_id, sum(kept) AS rows_kept,
                   count(*) FILTER (WHERE kept > 0) AS invoices, sum(lines) AS detail_lines,
                   sum((lines + 997) // 998) AS vouchers, sum(negative) AS negative_amounts,
                   sum(unparsable) AS unparsable_amounts
            FROM inv GROUP BY run_id)
SELECT r.run_id, CAST(coalesce(rows_loaded, 0) AS BIGINT) AS rows_loaded,
       CAST(coalesce(rows_blank_id, 0) AS BIGINT) AS rows_blank_id,
       CAST(coalesce(rows_loaded, 0) - coalesce(rows_blank_id, 0) - coalesce(rows_kept, 0) AS BIGINT) AS rows_filtered,
       CAST(coalesce(rows_kept, 0) AS BIGINT) AS rows_kept, CAST(coalesce(invoices, 0) AS BIGINT) AS invoices,
       CAST(coalesce(detail_lines, 0) AS BIGINT) AS detail_lines, CAST(coalesce(vouchers, 0) AS BIGINT) AS vouchers,
       CAST(coalesce(negative_amounts, 0) AS BIGINT) AS negative_amounts,
       CAST(coalesce(unparsable_amounts, 0) AS BIGINT) AS unparsable_amounts,
       CAST(coalesce(detail_lines, 0) + 2 * coalesce(vouchers, 0) AS BIGINT) AS journal_rows
FROM billing_runs r LEFT JOIN per_run USING (run_id) WHERE r.source_kind = 'table'
"""

IDENTITY_GROUPS_SQL = f"""
WITH RECURSIVE
c AS ({_clean_all()}),
edges AS (SELECT DISTINCT workday_id AS w, emp_no AS e FROM c WHERE workday_id <> '' AND emp_no <> ''),
ids AS (SELECT DISTINCT workday_id AS w FROM c WHERE workday_id <> ''),
reach(w, label) AS (
  SELECT w, w FROM ids
  UNION
  SELECT e2.w, r.label FROM reach r JOIN edges e1 ON e1.w = r.w JOIN edges e2 ON e2.e = e1.e),
groups AS (SELECT w, min(label) AS group_id FROM reach GROUP BY w)
SELECT w AS workday_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM groups
"""
