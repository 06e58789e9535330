"""Rebuilt journals, oversized amounts and unusual workbooks, on small made-up rows."""

import io
import re
import tempfile
import zipfile

from ledgerflow.functions.amounts import coerce_amount, round_binary_cents, round_half_up_cents
from ledgerflow.operators.accounts import DEFAULT_ACCOUNTS
from ledgerflow.operators.reports import oversized_amount_texts
from ledgerflow.sources.journal_table import compact_journal, latest_builds, read_journal, write_journal


def test_a_run_rebuilt_without_lines_has_none(spark):
    path = tempfile.mkdtemp(prefix="journal-") + "/journal"
    lines = spark.createDataFrame([("001", 1, 1, "5.00"), ("002", 1, 1, "7.00")], "run_id string, serial long, line_no int, amount string")
    runs = lines.select("run_id")
    write_journal(lines, path, runs)
    write_journal(lines.where("run_id = '002'"), path, runs)
    assert [tuple(r) for r in read_journal(spark, path).collect()] == [("002", 1, 1, "7.00")]
    write_journal(lines.where("run_id = '001'"), path, runs.where("run_id = '001'"))
    assert sorted(r.run_id for r in read_journal(spark, path).collect()) == ["001", "002"]
    write_journal(lines.limit(0), path, runs)
    assert read_journal(spark, path).count() == 0


def test_replaced_builds_are_not_opened(spark):
    """Made-up lines of two runs, each rebuilt once or more, then compacted."""
    path = tempfile.mkdtemp(prefix="journal-") + "/journal"
    schema = "run_id string, serial long, line_no int, amount string"

    def build(*rows, runs):
        write_journal(spark.createDataFrame(list(rows), schema), path, spark.createDataFrame([(r,) for r in runs], "run_id string"))

    build(("001", 1, 1, "old"), ("002", 1, 1, "old"), runs=["001", "002"])
    build(("001", 1, 1, "new"), runs=["001"])
    build(("002", 1, 1, "new"), runs=["002", "003"])
    current = [("001", 1, 1, "new"), ("002", 1, 1, "new")]
    assert sorted(map(tuple, read_journal(spark, path).collect())) == current
    assert latest_builds(spark, path).select("build").distinct().count() == 2
    assert re.search(r"PartitionFilters: \[build#\d+ IN", read_journal(spark, path)._jdf.queryExecution().toString())
    compact_journal(spark, path)
    assert latest_builds(spark, path).select("build").distinct().count() == 1
    assert sorted(map(tuple, read_journal(spark, path).collect())) == current
    build(runs=["001"])
    assert sorted(map(tuple, read_journal(spark, path).collect())) == current[1:]


def test_an_oversized_amount_posts_zero_and_is_reported(spark):
    texts = spark.createDataFrame([("r", "1e20"), ("r", "12.345"), ("r", "tbd")], "run_id string, gl_742234 string")
    amount = coerce_amount("gl_742234")
    found = texts.select(round_half_up_cents(amount).alias("half"), round_binary_cents(amount).alias("binary")).collect()
    assert [(str(r.half), str(r.binary)) for r in found] == [("0.00", "0.00"), ("-12.35", "-12.35"), ("0.00", "0.00")]
    own = [a for a in DEFAULT_ACCOUNTS if a.amount_column == "gl_742234"]
    assert [tuple(r) for r in oversized_amount_texts(texts, own).collect()] == [("r", 742234, "1e20", 1)]
