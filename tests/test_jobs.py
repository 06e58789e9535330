"""The writing jobs: every table they write equals the matching query."""

import tempfile

from helpers import rows_of

from ledgerflow.operators.sheets import sheet_layouts
from ledgerflow.plans import journals, received, sheets
from ledgerflow.sources.journal_table import read_journal
from ledgerflow.sources.tables import read_table


def test_journal_jobs_write_their_tables(spark, small_tables):
    out = tempfile.mkdtemp(prefix="jobs-")
    paths = journals.write_engine_journal(spark, small_tables, out + "/engine")
    written = read_journal(spark, paths["journal"]).select(*journals.JOURNAL_COLUMNS)
    assert rows_of(written) == rows_of(journals.journal_engine_query(spark, small_tables))
    assert spark.read.parquet(paths["empty_runs"]).count() >= 1

    paths = journals.write_script_journal(spark, small_tables, out + "/script")
    written = read_journal(spark, paths["journal"])
    offsets = written.where("line_type = 'offset'").count()
    assert spark.read.parquet(paths["invoice_summary"]).count() == offsets
    assert spark.read.parquet(paths["findings"]).count() == 0

    paths = journals.write_monthly_close(spark, small_tables, out + "/close")
    written = read_journal(spark, paths["journal"]).select(*journals.CLOSE_COLUMNS)
    assert rows_of(written) == rows_of(journals.journal_monthly_close_query(spark, small_tables))
    assert spark.read.parquet(paths["chosen_runs"]).count() >= 1


def test_validation_and_workbook_jobs(spark, small_tables):
    out = tempfile.mkdtemp(prefix="jobs-")
    paths = received.write_validation(spark, small_tables, out + "/validation")
    assert rows_of(spark.read.parquet(paths["verdicts"])) == rows_of(
        received.journal_validation_query(spark, small_tables))
    paths = sheets.write_workbook_journal(spark, small_tables, out + "/workbooks")
    written = read_journal(spark, paths["journal"]).select(*journals.JOURNAL_COLUMNS)
    assert rows_of(written) == rows_of(sheets.workbook_journal_query(spark, small_tables))
    layouts = sheet_layouts(read_table(spark, small_tables, "sheet_rows"))
    assert rows_of(spark.read.parquet(paths["quarantine"])) == rows_of(layouts.where("layout = 'error'"))
