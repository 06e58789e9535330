"""The journal table's merge laws and the stream's restart law."""

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
from helpers import rows_of
from pyspark.sql import functions as F

from ledgerflow.operators.runs import table_runs
from ledgerflow.plans.journals import journal_monthly_close_query, all_runs_by_profile_query
from ledgerflow.plans.upsert import apply_runs, current_journal
from ledgerflow.sources.billing_store import read_stored_billing, store_billing
from ledgerflow.sources.tables import read_billing_runs, read_table
from ledgerflow.streaming.journal_stream import start_journal_stream, streamed_journal


def test_upsert_laws(spark, small_tables):
    table = tempfile.mkdtemp(prefix="journal-table-")
    runs = table_runs(read_billing_runs(spark, small_tables)).orderBy("received_at", "run_id").collect()
    all_runs = table_runs(read_billing_runs(spark, small_tables))
    for r in runs:
        apply_runs(spark, small_tables, table, all_runs.where(F.col("run_id") == r.run_id))
    once = rows_of(current_journal(spark, table))
    assert once == rows_of(journal_monthly_close_query(spark, small_tables))
    apply_runs(spark, small_tables, table, all_runs.where(F.col("run_id") == runs[0].run_id))
    assert rows_of(current_journal(spark, table)) == once
    apply_runs(spark, small_tables, table, all_runs)
    assert rows_of(current_journal(spark, table)) == once


def stage(sf_dir, landing):
    runs = pq.read_table(os.path.join(sf_dir, "billing_runs.parquet")).to_pandas()
    runs = runs.sort_values(["received_at", "run_id"]).reset_index(drop=True)
    schema = pq.read_schema(os.path.join(sf_dir, "billing_runs.parquet"))
    os.makedirs(landing, exist_ok=True)
    paths = []
    for i in range(len(runs)):
        path = os.path.join(landing, f"run-{i:06d}.parquet")
        pq.write_table(pa.Table.from_pandas(runs.iloc[[i]], schema=schema, preserve_index=False), path)
        stamp = runs["received_at"].iloc[i].timestamp()
        os.utime(path, (stamp, stamp))
        paths.append(path)
    return paths


def test_stream_survives_a_restart(spark, small_tables):
    base = tempfile.mkdtemp(prefix="stream-test-")
    staged = tempfile.mkdtemp(prefix="stream-staged-")
    paths = stage(small_tables, staged)
    landing, out, ckpt = (os.path.join(base, n) for n in ("landing", "out", "checkpoint"))
    os.makedirs(landing)
    billing = os.path.join(base, "billing")
    store_billing(read_table(spark, small_tables, "billing_lines"), billing)
    half = len(paths) // 2
    for p in paths[:half]:
        os.link(p, os.path.join(landing, os.path.basename(p)))
    start_journal_stream(spark, small_tables, billing, landing, out, ckpt, runs_per_batch=2).awaitTermination()
    for p in paths[half:]:
        os.link(p, os.path.join(landing, os.path.basename(p)))
    start_journal_stream(spark, small_tables, billing, landing, out, ckpt, runs_per_batch=3).awaitTermination()
    start_journal_stream(spark, small_tables, billing, landing, out, ckpt, runs_per_batch=3).awaitTermination()
    assert rows_of(streamed_journal(spark, out)) == rows_of(all_runs_by_profile_query(spark, small_tables))


def plan_of(df):
    return df._jdf.queryExecution().toString()


def test_stored_billing_is_read_by_run(spark, small_tables, tmp_path):
    billing, path = read_table(spark, small_tables, "billing_lines"), str(tmp_path / "billing")
    store_billing(billing, path)
    runs = [r.run_id for r in billing.select("run_id").distinct().limit(2).collect()]
    found = read_stored_billing(spark, path, runs)
    assert rows_of(found.select(*billing.columns)) == rows_of(billing.where(F.col("run_id").isin(runs)))
    assert "PartitionFilters: [isnotnull(run_folder" in plan_of(found) or "PartitionFilters: [run_folder" in plan_of(found)
    assert "PushedFilters: [In(run_id" in plan_of(found)


def test_a_backlog_is_one_batch(spark, small_tables, tmp_path):
    """Forty made-up runs that landed before the stream starts are built together."""
    landing, checkpoint = str(tmp_path / "landing"), str(tmp_path / "checkpoint")
    runs = read_billing_runs(spark, small_tables)
    some = table_runs(runs).limit(1).drop("run_id").crossJoin(spark.range(40).select(F.concat(F.lit("MADE-UP-"), "id").alias("run_id")))
    some.select(*runs.columns).repartition(40, "run_id").write.option("maxRecordsPerFile", 1).parquet(landing)
    lines = read_table(spark, small_tables, "billing_lines")
    made = lines.where(F.col("run_id") == lines.first().run_id).limit(50).withColumn("run_id", F.lit("MADE-UP-7"))
    store_billing(made, str(tmp_path / "billing"))
    start_journal_stream(spark, small_tables, str(tmp_path / "billing"), landing, str(tmp_path / "out"), checkpoint).awaitTermination()
    assert [name for name in os.listdir(os.path.join(checkpoint, "commits")) if name.isdigit()] == ["0"]
    built = spark.read.parquet(os.path.join(str(tmp_path / "out"), "journal", "builds"))
    assert built.select("run_id").distinct().count() == 40


def test_stored_billing_of_very_many_runs(spark, small_tables, tmp_path):
    billing, path = read_table(spark, small_tables, "billing_lines"), str(tmp_path / "billing")
    store_billing(billing, path)
    runs = [r.run_id for r in billing.select("run_id").distinct().limit(2).collect()]
    found = read_stored_billing(spark, path, runs + [f"MADE-UP-{i}" for i in range(2000)])
    assert rows_of(found.select(*billing.columns)) == rows_of(billing.where(F.col("run_id").isin(runs)))
