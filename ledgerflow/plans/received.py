"""Checks of received journal upload sheets (the ``journal_uploads`` table)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.operators.checks import (
    balance_findings,
    control_totals,
    file_verdicts,
    line_limit_findings,
    offset_summary,
    voucher_findings,
)
from ledgerflow.operators.repair import mended_uploads
from ledgerflow.sources.tables import read_table


def _uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "journal_uploads")


def balance_check_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Received vouchers that do not balance within five cents."""
    return balance_findings(_uploads(spark, tables_dir))


def line_limit_check_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Received vouchers with more than 999 lines."""
    return line_limit_findings(_uploads(spark, tables_dir))


def control_total_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each received file's control total and its formula cell."""
    return control_totals(_uploads(spark, tables_dir))


def journal_validation_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A verdict per received file from its unbalanced and oversized vouchers."""
    return file_verdicts(_uploads(spark, tables_dir))


def invoice_summary_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each received offset line: invoice, IC code and balancing amount."""
    return offset_summary(_uploads(spark, tables_dir))


def write_validation(spark: SparkSession, tables_dir: str, out_dir: str) -> dict[str, str]:
    """Validation job: verdicts per file, with the findings per voucher beside them."""
    uploads = _uploads(spark, tables_dir)
    paths = {"verdicts": os.path.join(out_dir, "verdicts"), "findings": os.path.join(out_dir, "findings")}
    file_verdicts(uploads).write.mode("overwrite").parquet(paths["verdicts"])
    voucher_findings(uploads).write.mode("overwrite").parquet(paths["findings"])
    return paths


# Reference SQL (DuckDB) of the checks above, over the view journal_uploads.
_VOUCHER_STATS_SQL = """
SELECT file_name, reference, CAST(sum(coalesce(amount, 0)) AS DECIMAL(18,2)) AS difference,
       count(*) AS line_count
FROM journal_uploads WHERE reference IS NOT NULL GROUP BY file_name, reference
"""
BALANCE_FINDINGS_SQL = f"""
SELECT file_name, CAST(reference AS BIGINT) AS reference, difference
FROM ({_VOUCHER_STATS_SQL}) WHERE abs(difference) > 0.05
"""
LINE_LIMIT_FINDINGS_SQL = f"""
SELECT file_name, CAST(reference AS BIGINT) AS reference, line_count
FROM ({_VOUCHER_STATS_SQL}) WHERE line_count > 999
"""
CONTROL_TOTALS_SQL = """
SELECT file_name, CAST(sum(coalesce(amount, 0)) AS DECIMAL(18,2)) AS control_total,
       max(CASE WHEN amount IS NOT NULL THEN sheet_row END) AS last_amount_row,
       '=ROUND(SUM(J4:J' || CAST(max(CASE WHEN amount IS NOT NULL THEN sheet_row END) AS VARCHAR) || '),2)' AS formula
FROM journal_uploads GROUP BY file_name
"""
FILE_VERDICTS_SQL = f"""
WITH v AS ({_VOUCHER_STATS_SQL}),
f AS (SELECT file_name, count(*) AS vouchers, count(*) FILTER (WHERE abs(difference) > 0.05) AS unbalanced,
             count(*) FILTER (WHERE line_count > 999) AS too_long FROM v GROUP BY file_name),
t AS (SELECT file_name, count(*) AS row_count, CAST(sum(coalesce(amount, 0)) AS DECIMAL(18,2)) AS control_total
      FROM journal_uploads GROUP BY file_name)
SELECT t.file_name, t.row_count, coalesce(f.vouchers, 0) AS vouchers, coalesce(f.unbalanced, 0) AS unbalanced,
       coalesce(f.too_long, 0) AS too_long, coalesce(f.unbalanced, 0) + coalesce(f.too_long, 0) AS findings,
       coalesce(f.unbalanced, 0) + coalesce(f.too_long, 0) = 0 AS passed, t.control_total
FROM t LEFT JOIN f USING (file_name)
"""
OFFSET_SUMMARY_SQL = """
SELECT file_name, sheet_row, reference, assignment_number AS invoice, ref_key_1 AS ic_code, amount AS total_credit
FROM journal_uploads WHERE posting_key = '40'
"""


def mended_uploads_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Received journal files with every voucher balanced and within the line limit."""
    return mended_uploads(read_table(spark, tables_dir, "journal_uploads"))
