"""Dealing documents to shards that each hold the mixture of the whole.

Every document gets a place within its source from a seeded shuffle. Its
fractional rank, that place divided by the size of the source, spreads each
source evenly from 0 to 1. Sorted by it, the sources are interleaved in
proportion, so cuts at equal numbers of rows give shards of one mixture.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators.ranking import exclusive_prefix_sum
from ledgerflow.session import materialize
from ledgerflow.sources.tables import read_table

SHARDS = 16


def deal_to_shards(docs: DataFrame, shards: int = SHARDS, source: str = "source", seed: int = 11) -> DataFrame:
    """``docs`` with ``shard`` (0 to ``shards`` - 1) and ``slot``, the row's place in its shard from 0 without gaps.

    Shards differ by one row at most. A shard's share of a source differs from
    the source's share of all rows by no more than the rounding of one row for
    each source. Slots keep the interleaved order, so any stretch of a shard
    holds the mixture too. The same rows and seed give the same result, however
    they are partitioned.

    A null source is one more source. Repeated rows each get a slot. An empty
    table gives an empty result. Columns stay, except that ``shard`` and ``slot``
    are replaced. Rows move twice, so leave out columns that aren't needed.
    """
    docs = docs.drop("shard", "slot")
    # The row is carried as one column, so that its column names never clash with those used here.
    rows = docs.select(
        F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit("")).alias("origin"),
        F.xxhash64(F.lit(seed), *docs.columns).alias("draw"), F.xxhash64(*docs.columns).alias("tie"),
        F.struct(*docs.columns).alias("row"))
    ranked = exclusive_prefix_sum(rows, ["origin"], ["draw", "tie"], "before")
    ranked = materialize(ranked, "ranked")
    # Written first, so that Spark joins by the measured size of the table and needn't move a large source to one task.
    sizes = materialize(ranked.groupBy("origin").agg(F.count(F.lit(1)).alias("size")), "sizes")
    spread = ranked.join(sizes, "origin").select(
        ((F.col("before") + 0.5) / F.col("size")).alias("part"), "draw", "tie", "row")
    placed = exclusive_prefix_sum(spread, [], ["part", "draw", "tie"], "place")
    total = max(ranked.count(), 1)
    return placed.withColumn("shard", F.expr(f"cast(place * {shards} div {total} as int)")).select(
        "row.*", "shard", F.expr(f"place - (shard * {total}L + {shards - 1}) div {shards}").alias("slot"))


def write_shards(docs: DataFrame, path: str, shards: int = SHARDS, source: str = "source", seed: int = 11) -> None:
    """Writes ``docs`` as one folder of Parquet files for each shard, rows in the order of their slots."""
    dealt = deal_to_shards(docs, shards, source, seed)
    dealt.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def document_shards_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard and slot of every document, with the size and checksum of its text."""
    text = F.coalesce(F.encode("text", "UTF-8"), F.lit(b""))
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id", "source", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return deal_to_shards(docs).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
