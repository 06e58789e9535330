"""Removal of passages that repeat anywhere in the corpus.

A passage is a window of ``WINDOW`` consecutive words. Every window has an
anchor, the first of the short word runs in it with the smallest hash, so equal
windows have equal anchors at the same place. Windows around one anchor form a
piece of text; every window lies in exactly one piece, and only once.

1. Anchors that occur once are dropped; nothing near them can repeat.
2. Pieces with equal words are merged and counted. Where a piece occurs twice,
   all its windows repeat.
3. The other pieces are dealt to shards by anchor. Each shard builds a
   compressed FM-index of its pieces and streams them against it; backward
   search gives matching statistics, and stretches that match over at least a
   window repeat.
4. An anchor with very many different pieces would make one shard large. It is
   extended first: every window goes on for half of its other words, at least,
   on one side of the anchor, so its piece is cut in two, and each part is dealt
   by the anchor with those words. This repeats until no anchor is too common,
   five times at most, when the anchor is the whole window.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.fm_index import FMIndex, repeated_windows
from ledgerflow.llm.words import _BASE, _BASE_INVERSE, _powers, hashed_texts, mix
from ledgerflow.session import materialize, ship_package
from ledgerflow.sources.tables import read_table

WINDOW = 35
ANCHOR_WORDS = 8
#: Where an anchor can start in a window, and so the most windows that share one.
ANCHOR_PLACES = WINDOW - ANCHOR_WORDS + 1
SHARD_PIECES = 8_000
#: Anchors with more different pieces are extended.
COMMON_ANCHOR = 4_000

TEXT_KEY = ["text_a", "text_b"]
PIECES = ("doc_id long, text_a long, text_b long, n_words long, kept_sha256 string, "
          "starts array<int>, counts array<int>, places array<int>, anchors array<long>, contents array<long>")
READ = ("text_a long, text_b long, start int, count int, place int, anchor long, content long, times long, "
        "words binary")


def stretch_hashes(words: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of the words of each stretch, from running sums."""
    sums = np.zeros(len(words) + 1, dtype=np.uint64)
    np.cumsum(words * _powers(_BASE, len(words)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _powers(_BASE_INVERSE, len(words))[starts])


def anchored_pieces(words: np.ndarray) -> tuple[np.ndarray, ...]:
    """(first window, number of windows, place of the anchor, anchor, hash of its words) of every piece of a text."""
    if len(words) < WINDOW:
        none = np.zeros(0, dtype=np.int64)
        return none, none, none, none, none
    run = words
    for step in (1, 2, 4):
        run = mix(run[:-step] * np.uint64(0x2545F4914F6CDD1D) + run[step:])
    place = np.arange(len(run))
    for step in (1, 2, 4, 8, ANCHOR_PLACES - 16):
        later = run[step:] < run[:-step]
        run, place = np.where(later, run[step:], run[:-step]), np.where(later, place[step:], place[:-step])
    starts = np.flatnonzero(np.r_[True, place[1:] != place[:-1]])
    counts = np.diff(np.r_[starts, len(run)])
    return starts, counts, place[starts] - starts, run[starts].view(np.int64), stretch_hashes(words, starts, starts + counts + WINDOW - 1).view(np.int64)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, digests, columns = [], [], ([], [], [], [], [])
        for i, words in hashed_texts(batch.column(3)):
            text = batch.column(3)[i]
            kept = b" ".join(text.as_buffer().to_pybytes().split()) if text.is_valid else b""
            sizes.append(len(words))
            digests.append(hashlib.sha256(kept).hexdigest())
            for column, values in zip(columns, anchored_pieces(words)):
                column.append(values)
        kinds = (pa.int32(), pa.int32(), pa.int32(), pa.int64(), pa.int64())
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:3], pa.array(sizes, pa.int64()), pa.array(digests, pa.string()),
             *(pa.array(c, pa.list_(k)) for c, k in zip(columns, kinds))],
            names=["doc_id", *TEXT_KEY, "n_words", "kept_sha256", "starts", "counts", "places", "anchors", "contents"])


def _read_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The word hashes of the pieces that each text is asked for."""
    for batch in batches:
        wanted = batch.column(3)
        for i, words in hashed_texts(batch.column(2)):
            pieces = wanted[i].values
            starts, counts = pieces.field("start").to_pylist(), pieces.field("count").to_pylist()
            n = len(starts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([batch.column(k)[i].as_py()] * n, pa.int64()) for k in (0, 1)]
                + [pieces.field(name) for name in ("start", "count", "place", "anchor", "content", "times")]
                + [pa.array([words[s:s + c + WINDOW - 1].tobytes() for s, c in zip(starts, counts)], pa.binary())],
                names=[*TEXT_KEY, "start", "count", "place", "anchor", "content", "times", "words"])


def _search_shard(pieces: pa.Table) -> pa.Table:
    """Where the windows of pieces that occur once repeat inside other pieces."""
    count = pieces.column("count").to_numpy().astype(np.int64)
    words = np.frombuffer(b"".join(pieces.column("words").to_pylist()), np.uint64)
    _, symbols = np.unique(words, return_inverse=True)
    sizes = count + WINDOW - 1
    begin = np.r_[0, np.cumsum(sizes + 1)[:-1]]
    text = np.zeros(int((sizes + 1).sum()), dtype=np.int64)  # a 0 ends each piece
    text[np.arange(len(symbols)) + np.repeat(np.arange(len(sizes)), sizes)] = symbols + 1
    once = np.flatnonzero(pieces.column("times").to_numpy() == 1)
    repeated = repeated_windows(FMIndex(text, WINDOW), begin[once], count[once], WINDOW)
    edges = np.diff(np.r_[0, repeated.astype(np.int8), 0])
    first, after = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    piece = np.searchsorted(begin, first, side="right") - 1
    start = pieces.column("start").to_numpy()[piece] + first - begin[piece]
    return pa.table({"text_a": pieces.column("text_a").to_numpy()[piece], "text_b": pieces.column("text_b").to_numpy()[piece],
                     "start": start, "end": start + after - first + WINDOW - 1},
                    schema=pa.schema([(c, pa.int64()) for c in (*TEXT_KEY, "start", "end")]))


def _extender(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Cuts pieces around anchors of ``size`` words into those around the anchor with more words before or after it."""
    more = (WINDOW - size + 1) // 2

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start, count, place = (batch.column(c).to_numpy().astype(np.int64) for c in ("start", "count", "place"))
            words = np.frombuffer(b"".join(batch.column("words").to_pylist()), np.uint64)
            begin = np.r_[0, np.cumsum(count + WINDOW - 1)[:-1]]
            early = np.clip(place - more + 1, 0, count)  # windows with enough words before the anchor come first
            for skipped, kept, anchor in ((0 * early, early, place - more), (early, count - early, place)):
                row = np.flatnonzero(kept)
                skipped, kept, anchor = skipped[row], kept[row], anchor[row]
                first = begin[row] + skipped
                last = first + kept + WINDOW - 1
                at = begin[row] + anchor
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).take(pa.array(row)) for c in TEXT_KEY),
                     *(pa.array(c, pa.int32()) for c in (start[row] + skipped, kept, anchor - skipped)),
                     pa.array(stretch_hashes(words, at, at + size + more).view(np.int64)),
                     pa.array(stretch_hashes(words, first, last).view(np.int64)),
                     batch.column("times").take(pa.array(row)),
                     pa.array([words[a:b].tobytes() for a, b in zip(first, last)], pa.binary())],
                    names=[*TEXT_KEY, "start", "count", "place", "anchor", "content", "times", "words"])
    return extend


def _spans(pieces: DataFrame) -> DataFrame:
    """The words of whole pieces."""
    return pieces.select(*TEXT_KEY, F.col("start").cast("long").alias("start"),
                         (F.col("start") + F.col("count") + WINDOW - 1).cast("long").alias("end"))


def _crowded(contents: DataFrame) -> DataFrame:
    """(anchor, common) of the anchors whose pieces must be searched: some differ, and some occur once."""
    return materialize(contents.groupBy("anchor").agg(F.count(F.lit(1)).alias("different"), F.min("times").alias("fewest")).where(
        "different > 1 and fewest = 1").select("anchor", (F.col("different") > COMMON_ANCHOR).alias("common")), "anchors")


def _split_common(pieces: DataFrame, anchors: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(pieces to search, spans): extends common anchors until each has few different pieces.

    Parts that turn out equal are merged; the spans are theirs.
    """
    size, search, spans = ANCHOR_WORDS, [], []
    while True:
        marked = pieces.join(anchors, "anchor")
        search.append(marked.where("not common").drop("common"))
        if not anchors.where("common").limit(1).count():
            break
        parts = materialize(marked.where("common").select(*pieces.columns).mapInArrow(_extender(size), READ), "parts")
        size += (WINDOW - size + 1) // 2
        row = F.struct(*(c for c in pieces.columns if c not in ("anchor", "content", "times")))
        merged = materialize(parts.groupBy("anchor", "content").agg(
            F.count(F.lit(1)).alias("parts"), F.sum("times").alias("times"), F.min(row).alias("row")), "merged")
        equal = merged.where("parts > 1").select("anchor", "content")
        spans.append(_spans(parts.where("times = 1").drop("words").join(equal, ["anchor", "content"], "left_semi")))
        pieces = merged.select("row.*", "anchor", "content", "times").select(*pieces.columns)
        anchors = _crowded(pieces)
    return reduce(DataFrame.union, search), reduce(DataFrame.union, spans, _spans(pieces.limit(0)))


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        removed, digests, texts = [], [], []
        for text, spans in zip(batch.column(2), batch.column(3)):
            words = text.as_buffer().to_pybytes().split()
            change = np.zeros(len(words) + 1, dtype=np.int64)
            np.add.at(change, spans.values.field("start").to_numpy(), 1)
            np.add.at(change, spans.values.field("end").to_numpy(), -1)
            gone = np.cumsum(change)[:-1] > 0
            kept = b" ".join(words[i] for i in np.flatnonzero(~gone))
            removed.append(int(gone.sum()))
            digests.append(hashlib.sha256(kept).hexdigest())
            texts.append(kept)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(removed, pa.int64()), pa.array(digests, pa.string()),
             pa.array(texts, pa.binary()).cast(pa.string())], names=["text_a", "text_b", "n_removed", "removed_sha256", "kept_text"])


def repeated_passages(docs: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(documents, texts, spans): what each document holds, the texts that may repeat, and their repeated words.

    Spans are word ranges (``start`` to before ``end``) keyed by the hashes of the text.
    """
    ship_package(docs.sparkSession)
    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_a"),
                         F.xxhash64(F.lit(1), "text").alias("text_b"), "text")
    documents = materialize(source.mapInArrow(_cut, PIECES), "pieces")
    pieces = documents.select(*TEXT_KEY, F.explode(F.arrays_zip("starts", "counts", "places", "anchors", "contents")).alias("p")).select(
        *TEXT_KEY, F.col("p.starts").alias("start"), F.col("p.counts").alias("count"), F.col("p.places").alias("place"),
        F.col("p.anchors").alias("anchor"), F.col("p.contents").alias("content"))
    # Counts are written before they are joined, so that Spark can split the rows of a common anchor.
    anchors = documents.select(F.explode("anchors").alias("anchor")).groupBy("anchor").agg(F.count(F.lit(1)).alias("n"))
    anchors = materialize(anchors.where("n > 1").select("anchor"), "anchors")
    pieces = materialize(pieces.join(anchors, "anchor"), "repeated")

    contents = pieces.groupBy("anchor", "content").agg(
        F.count(F.lit(1)).alias("times"), F.min(F.struct(*TEXT_KEY, "start", "count", "place")).alias("at"))
    contents = materialize(contents, "contents")
    whole = _spans(pieces.join(contents.where("times > 1").select("anchor", "content"), ["anchor", "content"]))

    crowded = _crowded(contents)
    piece = F.struct("at.start", "at.count", "at.place", "anchor", "content", "times")
    asked = contents.join(crowded, "anchor").groupBy("at.text_a", "at.text_b").agg(F.collect_list(piece).alias("pieces"))
    texts = source.select(*TEXT_KEY, "text").join(pieces.select(*TEXT_KEY).distinct(), TEXT_KEY, "left_semi").dropDuplicates(TEXT_KEY)
    texts = materialize(texts, "texts")
    read = materialize(texts.join(asked, TEXT_KEY).mapInArrow(_read_pieces, READ), "words")

    search, merged = _split_common(read, crowded)
    shards = search.count() // SHARD_PIECES + 1
    searched = (search.groupBy(F.pmod(F.xxhash64("anchor"), F.lit(shards)).alias("shard"))
                .applyInArrow(_search_shard, "text_a long, text_b long, start long, end long"))
    return documents, texts, whole.union(merged).union(searched)


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """Removes every word covered by a window of 35 words that also starts anywhere else in ``docs``.

    ``docs`` needs ``doc_id`` and ``text``. Words are runs of bytes other than
    white space, compared as they are; all windows are judged on the input.
    Returns one row per input row: ``doc_id``, ``n_words``, ``n_removed``,
    ``kept_sha256`` (of the kept words joined by one space) and ``kept_text``
    (those words; null if nothing was removed). Null and empty texts have no
    words. Repeated rows are each other's repetition. An empty table gives an
    empty result.
    """
    documents, texts, spans = repeated_passages(docs)
    spans = spans.groupBy(*TEXT_KEY).agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    cleaned = texts.join(spans, TEXT_KEY).mapInArrow(
        _remove, "text_a long, text_b long, n_removed long, removed_sha256 string, kept_text string")
    return documents.select("doc_id", *TEXT_KEY, "n_words", "kept_sha256").join(cleaned, TEXT_KEY, "left").select(
        "doc_id", "n_words", F.coalesce("n_removed", F.lit(0).cast("long")).alias("n_removed"),
        F.coalesce("removed_sha256", "kept_sha256").alias("kept_sha256"), "kept_text")


def repeated_passages_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents without passages of 35 words or more that repeat."""
    return drop_repeated_passages(read_table(spark, tables_dir, "documents"))
