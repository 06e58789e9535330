"""Test items hidden in documents, by MinHash containment search.

An item is short and a document may be very long, so their signatures say
little about each other. Instead each item keeps the smallest hashes of its own
word shingles, and a document that holds most of the item must hold some of
them. Items are partitioned by size: the size of a partition sets how many
smallest hashes its items keep, so that an item above the threshold is never
missed. Only these find candidates, which are then confirmed by counting all
shared shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.words import hashed_texts, runs, shingles
from ledgerflow.session import materialize, ship_package
from ledgerflow.sources.tables import read_table

SHINGLE_WORDS = 5
#: The filter that documents pass through has a fixed size, whatever the number of items.
FILTER_BITS = 1 << 24


def kept_minima(size: int, percent: int) -> int:
    """How many smallest hashes the items of up to ``size`` shingles keep: one more than a match can lack."""
    return size - -(-size * percent // 100) + 1


def _item_shingles(percent: int):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, words in hashed_texts(batch.column(2), fold_case=True):
                items = shingles(words, SHINGLE_WORDS)
                if len(items):
                    partition = 1 << int(len(items) - 1).bit_length()
                    least = np.arange(len(items)) < kept_minima(partition, percent)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([batch.column(c)[i].as_py()] * len(items), kind) for c, kind in
                         ((0, pa.int64()), (1, pa.int64()))]
                        + [pa.array(items.view(np.int64)), pa.array(least), pa.array([len(items)] * len(items), pa.int64()),
                           pa.array([min(len(words), SHINGLE_WORDS)] * len(items), pa.int64())],
                        names=["item_id", "item_hash", "shingle", "least", "n_item", "n_words"])
    return read


def _document_shingles(marked: Broadcast, sizes: list[int]):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.frombuffer(marked.value, np.uint8)
        for batch in batches:
            rows, found = [], []
            for i, words in hashed_texts(batch.column(2), fold_case=True):
                items = np.concatenate([words[:0], *(runs(words, size) for size in sizes)])
                at = (items % np.uint64(FILTER_BITS)).astype(np.int64)
                items = np.unique(items[(bits[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1])
                rows.append(np.full(len(items), i))
                found.append(items)
            if rows:
                at = pa.array(np.concatenate(rows))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(at), batch.column(1).take(at), pa.array(np.concatenate(found).view(np.int64))],
                    names=["doc_id", "text_hash", "shingle"])
    return read


def _filter_of(items: DataFrame) -> Broadcast:
    """A bitmap of all item shingles; at most ``FILTER_BITS`` bits reach the driver."""
    at = F.col("shingle").bitwiseAND(F.lit(FILTER_BITS - 1))
    words = (items.select(at.alias("bit")).groupBy(F.floor(F.col("bit") / 32).alias("word"))
             .agg(F.expr("bit_or(shiftleft(1L, cast(bit % 32 as int)))").alias("bits")).toArrow())
    bits = np.zeros(FILTER_BITS // 32, dtype="<u4")
    bits[words.column("word").to_numpy()] = words.column("bits").to_numpy()
    return items.sparkSession.sparkContext.broadcast(bits.tobytes())


def contained_items(docs: DataFrame, items: DataFrame, percent: int = 80) -> DataFrame:
    """Every (document, item) where the document holds ``percent`` of the item's distinct five-word shingles.

    ``docs`` needs ``doc_id`` and ``text``, ``items`` needs ``item_id`` and
    ``text``. Returns ``doc_id``, ``item_id``, ``n_shared``, ``n_item``,
    ``containment`` and ``text_hash`` (hash of the document's text). Words are
    runs of bytes other than white space, A-Z read as a-z. An item with
    fewer than five words is one shingle; null and empty texts match nothing. Repeated rows of a
    document or an item give one row; rows that share an id but not a text are
    judged apart. Empty tables give an empty result.
    """
    ship_package(docs.sparkSession)

    def keyed(table: DataFrame, key: str) -> DataFrame:
        return table.select(F.col(key).cast("long").alias(key), F.xxhash64("text").alias("text_hash"), "text")

    wanted = materialize(keyed(items, "item_id").distinct().mapInArrow(
        _item_shingles(percent), "item_id long, item_hash long, shingle long, least boolean, n_item long, n_words long"), "items")
    sizes = [row.n_words for row in wanted.select("n_words").distinct().collect()]
    present = keyed(docs, "doc_id").mapInArrow(
        _document_shingles(_filter_of(wanted), sizes), "doc_id long, text_hash long, shingle long").distinct()
    # As one column each, ids may be null.
    present = materialize(present.select(F.struct("doc_id", "text_hash").alias("doc"), "shingle"), "present")
    wanted = wanted.select(F.struct("item_id", "item_hash", "n_item").alias("item"), "shingle", "least")
    pairs = candidates(present, wanted)
    shared = (pairs.join(wanted.select("item", "shingle"), "item").join(present, ["doc", "shingle"])
              .groupBy("doc", "item").agg(F.count(F.lit(1)).alias("n_shared")))
    return shared.where(100 * F.col("n_shared") >= percent * F.col("item.n_item")).select(
        "doc.doc_id", "item.item_id", "n_shared", "item.n_item", (F.col("n_shared") / F.col("item.n_item")).alias("containment"),
        "doc.text_hash")


def candidates(present: DataFrame, wanted: DataFrame) -> DataFrame:
    """(doc, item) pairs that share one of the smallest hashes that the item keeps; all others are too far apart."""
    return present.join(wanted.where("least").select("item", "shingle"), "shingle").select("doc", "item").distinct()


def drop_contaminated(docs: DataFrame, items: DataFrame, percent: int = 80, least_words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` without the documents that hold a test item of ``least_words`` or more.

    Shorter items, such as the answer "yes", stand in many clean documents and
    remove none. Columns stay as they are. Null and empty texts stay, and so do
    repeated rows. Without items nothing goes; an empty table stays empty.
    """
    long = items.where(F.size(F.regexp_extract_all("text", F.lit(r"[^\x20\x09-\x0D]+"), 0)) >= least_words)
    found = materialize(contained_items(docs, long, percent).select("doc_id", "text_hash").distinct(), "contaminated")
    # The row travels as one column, so that its column names never clash with those used here.
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"), F.struct(*docs.columns).alias("row"))
    same = (F.col("r.text_hash") == F.col("f.text_hash")) & F.col("r.doc_id").eqNullSafe(F.col("f.doc_id"))
    return rows.alias("r").join(found.alias("f"), same, "left_anti").select("row.*")


def benchmark_leaks_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and the share of it they hold."""
    return contained_items(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
