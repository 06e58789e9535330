"""Journals built continuously as billing runs arrive.

Run records (rows of ``billing_runs``) arrive as files in a landing folder;
a file stream picks them up oldest first. Each micro-batch builds the
journals of its table runs, each under its own profile, and writes them into
a journal table as the new result of those runs, in one job. If a batch is
replayed after a stop, it replaces the same runs with the same lines, so no
run goes missing, is doubled or is half-written. The stream's checkpoint
records which files were processed.

Billing rows come from a store that keeps runs apart (``sources.billing_store``),
so a micro-batch reads the rows of its own runs only. A batch takes every record
that has landed by default: building a journal is one distributed job whatever the
number of runs, so a backlog is cleared in one go instead of a job for every few runs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgerflow.operators.runs import table_runs
from ledgerflow.plans.journals import CLOSE_COLUMNS, journals_by_profile, runs_with_profile
from ledgerflow.session import materialize
from ledgerflow.sources.billing_store import read_stored_billing
from ledgerflow.sources.journal_table import read_journal, write_journal
from ledgerflow.sources.tables import read_billing_runs


def journal_table_path(out_dir: str) -> str:
    return os.path.join(out_dir, "journal")


def start_journal_stream(spark: SparkSession, tables_dir: str, billing_dir: str, landing_dir: str, out_dir: str,
                         checkpoint_dir: str, runs_per_batch: int | None = None,
                         available_now: bool = True) -> StreamingQuery:
    """Start the stream; with ``available_now`` it stops once the landing folder is drained.

    ``billing_dir`` is the billing store; a run's rows must be there before its
    record lands in ``landing_dir``. ``runs_per_batch`` limits a batch (no limit by default).
    """
    schema = read_billing_runs(spark, tables_dir).schema

    def build(batch: DataFrame, epoch_id: int) -> None:
        chosen = runs_with_profile(table_runs(batch)).select("run_id", "entity", "period", "profile")
        # Written, so that the record files are read once and joins know how small this table is.
        chosen = materialize(chosen.dropDuplicates(["run_id"]), "arrived")
        # At most as many ids as a batch has files.
        arrived = [row.run_id for row in chosen.select("run_id").collect()]
        if not arrived:
            return
        journal = journals_by_profile(spark, tables_dir, chosen, billing=read_stored_billing(spark, billing_dir, arrived))
        write_journal(journal, journal_table_path(out_dir), chosen)

    records = spark.readStream.schema(schema)
    if runs_per_batch is not None:
        records = records.option("maxFilesPerTrigger", runs_per_batch)
    writer = records.parquet(landing_dir).writeStream.foreachBatch(build).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def streamed_journal(spark: SparkSession, out_dir: str) -> DataFrame:
    """The journal table the stream has written so far."""
    return read_journal(spark, journal_table_path(out_dir)).select(*CLOSE_COLUMNS)
