"""A quality classifier: ordinal cumulative-link regression on graded texts.

Texts are hashed into features: the distinct words, and the shapes of the
tokens around them (capitals, trailing and standing symbols). One weight per
feature is shared by all grades, and ordered thresholds cut the score into
grades, so P(grade >= k) = logistic(score - threshold_k).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.words import SPACE, hash_words, mix, text_slices, word_spans
from ledgerflow.session import ship_package
from ledgerflow.sources.tables import read_table

FEATURES = 1 << 18
SHAPES = 1 << 10
#: Most graded documents that the model is fitted on; they are drawn by a hash of their ids.
TRAINING_DOCUMENTS = 12_000
GRADES = 3
#: Documents less likely than this to be good are rejected.
LEAST_CHANCE = 0.6
#: Keeps the weights of features with little evidence near zero.
STEADY = 3e-4
#: A feature found in fewer graded documents has no weight.
LEAST_DOCUMENTS = 5

_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[33:127] = True
_SYMBOL[[*range(48, 58), *range(65, 91), *range(97, 123)]] = False
_BETWEEN = SPACE | _SYMBOL
_UPPER = np.zeros(256, dtype=bool)
_UPPER[65:91] = True


def _shapes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A small number for the form of each token: its last symbols and whether it starts with two capitals."""
    last, before = data[ends - 1], data[np.maximum(ends - 2, starts)]
    tail = np.where(_SYMBOL[last], last.astype(np.uint64) * 256 + np.where(_SYMBOL[before], before, 0), 0)
    shout = _UPPER[data[starts]] & _UPPER[data[np.minimum(starts + 1, ends - 1)]] & (ends - starts > 1)
    return mix(tail * np.uint64(2) + shout + np.uint64(1)) % np.uint64(SHAPES - 1) + np.uint64(1)


def text_features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(indexes, values) of every text, by row. Words count once; shapes, and words said twice in a row (index 0), by their share."""
    for _, _, data, offsets in text_slices(texts):
        starts, ends = word_spans(data, offsets, _BETWEEN)
        words = hash_words(data, starts, ends, fold_case=True) % np.uint64(FEATURES - SHAPES) + np.uint64(SHAPES)
        word_at = np.searchsorted(starts, offsets)
        starts, ends = word_spans(data, offsets)
        shapes = _shapes(data, starts, ends).astype(np.int64) if len(starts) else np.zeros(0, np.int64)
        shape_at = np.searchsorted(starts, offsets)
        for i in range(len(offsets) - 1):
            run, form = words[word_at[i]:word_at[i + 1]], shapes[shape_at[i]:shape_at[i + 1]]
            own = np.unique(run).astype(np.int64)
            share = np.bincount(form, minlength=1).astype(np.float64) / max(1, len(form))
            share[0] = (run[1:] == run[:-1]).sum() / max(1, len(run))
            shape = np.flatnonzero(share)
            yield np.r_[shape, own], np.r_[5.0 * share[shape], np.full(len(own), 0.6)]


@dataclass
class OrdinalModel:
    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, texts: pa.Array) -> np.ndarray:
        """P(grade >= k) for k = 1, 2, ... of every text."""
        scores = np.array([self.weights[at] @ value for at, value in text_features(texts)]).reshape(-1, 1)
        return 1 / (1 + np.exp(np.clip(self.thresholds - scores, -60, 60)))


def fit_ordinal(features: list[tuple[np.ndarray, np.ndarray]], grades: np.ndarray, rounds: int = 200,
                rate: float = 0.2, penalty: float = 2e-5) -> OrdinalModel:
    """Maximum likelihood by gradient steps on the shared weights and the ordered thresholds.

    The thresholds are a first one plus exponentials of free steps, so they stay ordered.
    """
    n, count = len(features), int(max(grades, default=0)) + 1
    column = np.concatenate([f[0] for f in features])
    value = np.concatenate([f[1] for f in features])
    row = np.repeat(np.arange(n), [len(f[0]) for f in features])
    known = (np.bincount(column, minlength=FEATURES) >= LEAST_DOCUMENTS)[column]
    column, value, row = column[known], value[known], row[known]
    free = np.r_[np.zeros(FEATURES), -1.0, np.zeros(max(0, max(count, GRADES) - 2))]
    first, second = np.zeros_like(free), np.zeros_like(free)
    for step in range(1, rounds + 1):
        weights, gaps = free[:FEATURES], np.exp(free[FEATURES + 1:])
        thresholds = free[FEATURES] + np.r_[0.0, np.cumsum(gaps)]
        score = np.bincount(row, value * weights[column], n)
        padded = np.r_[-np.inf, thresholds, np.inf]
        below = 1 / (1 + np.exp(np.clip(score - padded[grades], -60, 60)))
        upto = 1 / (1 + np.exp(np.clip(score - padded[grades + 1], -60, 60)))
        chance = np.maximum(upto - below, 1e-12)
        slope_upto, slope_below = upto * (1 - upto) / chance / n, below * (1 - below) / chance / n
        by_row = slope_upto - slope_below
        by_threshold = (np.bincount(grades, slope_below, len(padded))
                        - np.bincount(grades + 1, slope_upto, len(padded)))[1:-1]
        later = np.cumsum(by_threshold[::-1])[::-1]
        gradient = np.r_[np.bincount(column, value * by_row[row], FEATURES) + penalty * weights, later[0], later[1:] * gaps]
        first = 0.9 * first + 0.1 * gradient
        second = 0.99 * second + 0.01 * gradient ** 2
        free = free - rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + STEADY)
    return OrdinalModel(free[:FEATURES], free[FEATURES] + np.r_[0.0, np.cumsum(np.exp(free[FEATURES + 1:]))])


def _featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = list(text_features(batch.column(1)))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array([f[0] for f in found], pa.list_(pa.int32())),
             pa.array([f[1] for f in found], pa.list_(pa.float32()))], names=["grade", "at", "value"])


def grade_labels(labels: DataFrame) -> DataFrame:
    """(doc_id, grade) from quality and toxicity marks: 0 toxic, 1 poor, 2 good. Rows with a null mark or id go."""
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).otherwise(2)
    return labels.dropna(subset=["doc_id", "quality", "toxic"]).groupBy("doc_id").agg(F.min(grade).alias("grade"))


def fit_quality(docs: DataFrame, graded: DataFrame, most: int = TRAINING_DOCUMENTS) -> OrdinalModel:
    """Fits the model on at most ``most`` documents of ``graded`` (``doc_id``, ``grade`` from 0).

    The features of those documents, and nothing else, are brought together for the fit.
    """
    ship_package(docs.sparkSession)
    drawn = graded.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    sample = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(drawn), "doc_id").select(
        F.col("grade").cast("int").alias("grade"), "text")
    found = sample.mapInArrow(_featurize, "grade int, at array<int>, value array<float>").toArrow()
    features = list(zip((np.asarray(x.values) for x in found.column("at")), (np.asarray(x.values) for x in found.column("value"))))
    if not features:
        return OrdinalModel(np.zeros(FEATURES), np.full(GRADES - 1, -30.0))
    return fit_ordinal(features, found.column("grade").to_numpy().astype(np.int64))


def score_quality(docs: DataFrame, model: OrdinalModel) -> DataFrame:
    """``docs`` plus ``expected_grade`` and ``good_chance``, the probability of the highest grade.

    A null or empty text gets null in both: there is nothing to judge. With no
    graded documents every text counts as good.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast((model.weights.astype(np.float32), model.thresholds))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = OrdinalModel(*shared.value)
        for batch in batches:
            text = batch.column(batch.schema.get_field_index("text"))
            tails = own.tails(text)
            blank = np.array([not x.is_valid or len(x.as_buffer()) == 0 for x in text], dtype=bool)
            added = [pa.array(tails.sum(axis=1), mask=blank), pa.array(tails[:, -1], mask=blank)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], names=[*batch.schema.names, "expected_grade", "good_chance"])

    source = docs.drop("expected_grade", "good_chance")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema.fields)
    return source.mapInArrow(judge, f"{fields}, expected_grade double, good_chance double")


def drop_poor(docs: DataFrame, labels: DataFrame, least_chance: float = LEAST_CHANCE) -> DataFrame:
    """``docs`` without those whose chance of the highest grade is below ``least_chance``.

    Texts that can't be judged stay. Columns stay as they are.
    """
    scored = score_quality(docs, fit_quality(docs, grade_labels(labels)))
    return scored.where(F.coalesce(F.col("good_chance") >= least_chance, F.lit(True))).select(*docs.columns)


def quality_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's expected grade and its chance of being good, with the verdict."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = fit_quality(docs, grade_labels(read_table(spark, tables_dir, "labels")))
    return score_quality(docs, model).select(
        "doc_id", "expected_grade", "good_chance", F.coalesce(F.col("good_chance") >= LEAST_CHANCE, F.lit(True)).alias("kept"))
