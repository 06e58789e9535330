"""Spelling variants: rare words that differ by one letter from a far more common one.

A word with one letter inserted, deleted or replaced still has one half
unchanged. So words meet in groups that share a half, groups are dealt to
shards, and each shard builds a bidirectional FM-index of its delimited words.
A search matches one half of a word exactly, then turns and extends across the
other half, allowing one error.

A half that very many words share would make one shard large. The place of the
error is then narrowed: the other half is cut in two, and words meet once for
each part that may hold the error, sharing all the rest. That is repeated until
groups are small, at the latest when one place is left.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.bidirectional_index import LEFT, RIGHT, VocabularyIndex
from ledgerflow.session import materialize, ship_package

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LEAST_LETTERS = 7
LEAST_COUNT = 2
#: How many times as common as a word its form must be.
DOMINANCE = 10
SHARD_WORDS = 20_000
#: Groups with more words are cut further.
GROUP_WORDS = 5_000

PAIRS = "word string, n long, near string, near_n long"


def vocabulary(docs: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT) -> DataFrame:
    """(word, n): runs of letters, A-Z in lower case, with the number of their occurrences."""
    runs = F.regexp_extract_all(F.translate("text", UPPER, LOWER), F.lit(f"[a-zÀ-ÿ]{{{least_letters},}}"), 0)
    return docs.select(F.explode(runs).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(
        F.col("n") >= least_count)


def meeting_groups(words: DataFrame, least_letters: int) -> DataFrame:
    """(word, n, size, errors, meeting): every two near words share a ``meeting`` for the length of the shorter one.

    ``errors`` is the half that may hold the error. From ``low`` to before
    ``high`` are its possible places, counted in letters of the shorter word.
    """
    letters = F.char_length("word")
    half = F.floor(F.col("size") / 2).cast("int")
    rows = words.withColumn("size", F.explode(F.array(letters, letters - 1))).where(F.col("size") >= least_letters)
    holes = F.array(F.struct(F.lit(RIGHT).alias("errors"), half.alias("low"), F.col("size").alias("high")),
                    F.struct(F.lit(LEFT).alias("errors"), F.lit(0).alias("low"), half.alias("high")))
    rows = rows.select("word", "n", "size", F.inline(holes))
    shared = F.xxhash64("size", "low", "high", F.expr("left(word, low)"), F.expr("right(word, size - high)"))
    settled = None
    while True:
        rows = materialize(rows.withColumn("meeting", shared), "meetings")
        crowded = materialize(rows.where("high - low > 1").groupBy("meeting").agg(F.count(F.lit(1)).alias("words"))
                              .where(F.col("words") > GROUP_WORDS).select("meeting"), "crowded")
        small = rows.join(crowded, "meeting", "left_anti").select("word", "n", "size", "errors", "meeting")
        settled = small if settled is None else settled.union(small)
        if crowded.isEmpty():
            return settled
        middle = F.expr("(low + high) div 2").cast("int")
        parts = F.array(F.struct("low", middle.alias("high")), F.struct(middle.alias("low"), "high"))
        rows = rows.join(crowded, "meeting", "left_semi").select("word", "n", "size", "errors", F.inline(parts))


def _search_shard(rows: pa.Table) -> pa.Table:
    """The near words among the words of a shard, each pair once for each half that leads to it."""
    coded = rows.column("word").combine_chunks().dictionary_encode()
    words, word = coded.dictionary, coded.indices.to_numpy().astype(np.int64)
    n = np.zeros(len(words), dtype=np.int64)
    n[word] = rows.column("n").to_numpy()
    texts = words.to_pylist()
    sizes = np.array([len(text) for text in texts])
    codes = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    index = VocabularyIndex(np.unique(codes, return_inverse=True)[1] + 1, sizes)
    size, errors = rows.column("size").to_numpy(), rows.column("errors").to_numpy()
    found = []
    for side in (LEFT, RIGHT):
        asked = np.unique(word[(errors == side) & (sizes[word] == size)])
        half = sizes[asked] // 2
        found.append(index.near_words(asked, half if side == RIGHT else sizes[asked] - half, side))
    one, other = (np.concatenate(columns) for columns in zip(*found))
    return pa.table({"word": words.take(pa.array(one)), "n": n[one], "near": words.take(pa.array(other)), "near_n": n[other]})


def near_words(words: DataFrame, least_letters: int = LEAST_LETTERS) -> DataFrame:
    """(word, n, near, near_n) for all words of a vocabulary that differ by one inserted, deleted or replaced letter, both ways."""
    ship_package(words.sparkSession)
    rows = materialize(meeting_groups(words, least_letters), "shards")
    shards = rows.count() // SHARD_WORDS + 1
    pairs = rows.groupBy(F.pmod("meeting", F.lit(shards)).alias("shard")).applyInArrow(_search_shard, PAIRS).distinct()
    back = F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    return pairs.select(F.inline(F.array(F.struct("word", "n", "near", "near_n"), back)))


def last_forms(forms: DataFrame) -> DataFrame:
    """(word, root): where the chain of forms ends that starts at each word of ``forms`` (``word``, ``form``)."""
    steps = materialize(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        ahead = steps.select(F.col("word").alias("root"), F.col("root").alias("further"))
        steps = materialize(steps.select("word", "root").join(ahead, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "roots")
        if steps.where("moved").isEmpty():
            return steps.select("word", "root")


def spelling_variants(docs: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT,
                      dominance: int = DOMINANCE) -> DataFrame:
    """Every word of the documents with the common word that it is probably a variant of.

    ``docs`` needs ``text``. Words are runs of letters from A-Z, a-z and U+00C0 to
    U+00FF, A-Z read as a-z, of ``least_letters`` or more that occur ``least_count``
    times or more. Two words are near if one letter is inserted, deleted or
    replaced between them.

    Returns ``word``; ``form``, its most common near word (of equal ones the
    first in code-point order) if that is at least ``dominance`` times as common,
    else null; ``root``, the last word reached by following forms, the word itself
    if it has none; ``n``, its occurrences; ``n_near``, its near words; and
    ``form_n``, the occurrences of its form. Null and empty texts have no words;
    repeated rows count each time; an empty table gives an empty result.
    """
    words = materialize(vocabulary(docs, least_letters, least_count), "vocabulary")
    best = near_words(words, least_letters).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best"))
    common = -F.col("best.rank") >= dominance * F.col("n")
    variants = materialize(words.join(best, "word", "left").select(
        "word", F.when(common, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(common, -F.col("best.rank")).alias("form_n")), "variants")
    roots = last_forms(variants.where("form is not null"))
    return variants.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
