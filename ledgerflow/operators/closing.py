"""Runs that arrive after the books of their period were closed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.config import OFFSET_ACCOUNT
from ledgerflow.functions.amounts import CENTS, total_cents
from ledgerflow.operators.runs import latest_runs, utc_instant


def dated_runs(runs: DataFrame, closes: DataFrame) -> DataFrame:
    """Runs of closed periods, each marked ``late`` if it arrived after the close."""
    closed = closes.select("period", utc_instant(closes, "closed_at").alias("closed_at")).where("closed_at is not null")
    late = F.coalesce(utc_instant(runs, "received_at") > F.col("closed_at"), F.lit(False))
    return runs.join(closed, "period").withColumn("late", late).drop("closed_at")


def runs_around_close(dated: DataFrame) -> DataFrame:
    """The runs that the month-end journal rests on now (``now``) or rested on at the close (``at_close``)."""
    keys = ["entity", "period", "run_id", "profile", "currency"]
    now = latest_runs(dated).select(*keys, F.lit(True).alias("now"), F.lit(False).alias("at_close"))
    before = latest_runs(dated.where("not late")).select(*keys, F.lit(False).alias("now"), F.lit(True).alias("at_close"))
    return now.union(before).groupBy(*keys).agg(F.bool_or("now").alias("now"), F.bool_or("at_close").alias("at_close"))


def changed_totals(details: DataFrame, chosen: DataFrame, late: DataFrame) -> DataFrame:
    """Journal totals per period, currency and account that late runs changed.

    ``details`` are detail lines with ``run_id``, ``account`` and ``cents``. An
    offset line is the negated sum of its details, so totals of the offset
    account follow from sums per run, and no line is numbered.
    """
    by_run = details.groupBy("run_id", F.col("account").cast("int").alias("account")).agg(F.sum("cents").alias("total"))
    lines = by_run.select("run_id", F.inline(F.array(
        F.struct("account", "total"), F.struct(F.lit(OFFSET_ACCOUNT).alias("account"), (-F.col("total")).alias("total")))))
    zero = F.lit(0).cast(CENTS)
    totals = lines.join(chosen, "run_id").groupBy("period", "currency", "account").agg(
        F.sum(F.when(F.col("at_close"), F.col("total")).otherwise(zero)).alias("total_at_close"),
        F.sum(F.when(F.col("now"), F.col("total")).otherwise(zero)).alias("total_now"))
    changed = totals.withColumn("change", F.col("total_now") - F.col("total_at_close")).where("change != 0")
    return changed.join(late, "period").select(
        "period", "currency", "account", *[total_cents(F.col(c)).alias(c) for c in ("total_at_close", "total_now", "change")], "late_runs")
