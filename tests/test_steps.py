"""Step and run queries against their DuckDB statements."""

import os

import pytest
from helpers import duck, rows_of, sql_rows

from ledgerflow.plans import runs, step_sql, steps

CASES = [
    (steps.normalize_missing_query, step_sql.NORMALIZED_BILLING_SQL),
    (steps.strip_text_query, step_sql.CLEAN_BILLING_SQL),
    (steps.coerce_amount_query, step_sql.COERCED_AMOUNTS_SQL),
    (steps.drop_blank_ids_query, step_sql.BLANK_ID_DROP_SQL),
    (steps.billable_billed_query, step_sql.KEPT_ROWS_SQL),
    (steps.require_invoice_query, step_sql.SCRIPT_KEPT_ROWS_SQL),
    (steps.employee_ref_fallback_query, step_sql.EMPLOYEE_REF_FALLBACK_SQL),
    (steps.billing_order_query, step_sql.BILLING_ORDER_SQL),
    (steps.unpivot_gl_query, step_sql.UNPIVOT_SQL),
    (steps.skip_small_amounts_query, step_sql.SKIP_SMALL_SQL),
    (steps.round_half_up_query, step_sql.HALF_UP_CENTS_SQL),
    (steps.round_binary_query, step_sql.BINARY_CENTS_SQL),
    (steps.invoice_ic_code_query, step_sql.INVOICE_IC_SQL),
    (runs.run_settings_query, step_sql.RUN_SETTINGS_SQL),
    (runs.export_naming_query, step_sql.EXPORT_NAMES_SQL),
    (runs.run_registry_query, step_sql.RUN_REGISTRY_SQL),
    (runs.empty_run_check_query, step_sql.EMPTY_RUNS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_step_matches_sql(spark, data_root, query, sql, folder):
    tables = os.path.join(data_root, folder)
    if not os.path.exists(tables):
        pytest.skip(f"no {folder} tables")
    assert rows_of(query(spark, tables)) == sql_rows(duck(tables), sql)


def test_detail_lines_get_their_code_by_block(spark, small_tables):
    """Rows are read from the blocks that spread a large invoice, not gathered by invoice."""
    from ledgerflow.plans.steps import detail_lines_query

    assert [path for path in detail_lines_query(spark, small_tables).inputFiles() if "/blocks-" in path]
