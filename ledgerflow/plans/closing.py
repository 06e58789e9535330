"""What runs that arrived after the month-end close change, and the postings that correct it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.config import DETAIL_POSTING_KEY, OFFSET_POSTING_KEY
from ledgerflow.functions.amounts import CENTS
from ledgerflow.operators.closing import changed_totals, dated_runs, runs_around_close
from ledgerflow.operators.runs import resolved_settings, table_runs
from ledgerflow.plans.journals import CLOSE_COLUMNS, journals_by_profile
from ledgerflow.plans.reports import details_for
from ledgerflow.sources.tables import read_billing_lines, read_billing_runs, read_table


def _dated(spark: SparkSession, tables_dir: str) -> DataFrame:
    runs = table_runs(read_billing_runs(spark, tables_dir))
    settings = resolved_settings(runs).select("run_id", "profile", "currency").dropDuplicates(["run_id"])
    runs = runs.select("run_id", "entity", "period", "version", "received_at").join(settings, "run_id")
    return dated_runs(runs, read_table(spark, tables_dir, "period_closes"))


def late_run_impact_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per closed period, currency and account: the journal total at the close and now, where late runs changed it."""
    dated = _dated(spark, tables_dir)
    late = dated.where("late").groupBy("period").agg(F.count_distinct("run_id").alias("late_runs"))
    chosen = runs_around_close(dated.join(late, "period", "left_semi"))
    billing = read_billing_lines(spark, tables_dir).join(chosen.select("run_id", "profile"), "run_id")
    return changed_totals(details_for(spark, tables_dir, None, billing), chosen, late)


def post_close_corrections_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Journal lines that bring closed books up to date with late runs.

    Where another run counts now than at the close, the lines of the earlier
    one are reversed (amount negated, posting keys swapped) and those of the
    later one posted.
    """
    replaced = runs_around_close(_dated(spark, tables_dir)).where("now != at_close").withColumn(
        "kind", F.when(F.col("now"), F.lit("posting")).otherwise(F.lit("reversal")))
    lines = journals_by_profile(spark, tables_dir, replaced, carry=("kind",))
    reversal = F.col("kind") == F.lit("reversal")
    swapped = F.when(F.col("posting_key") == OFFSET_POSTING_KEY, DETAIL_POSTING_KEY).otherwise(OFFSET_POSTING_KEY)
    lines = lines.withColumns({
        "amount": F.when(reversal, -F.col("amount")).otherwise(F.col("amount")).cast(CENTS),
        "posting_key": F.when(reversal, swapped).otherwise(F.col("posting_key"))})
    return lines.select("entity", "period", "kind", *CLOSE_COLUMNS[2:])
