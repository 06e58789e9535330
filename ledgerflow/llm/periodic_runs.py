"""Stretches of text that repeat one period over and over.

A run is a stretch of consecutive words in which words one period apart are
identical, several periods long. Every word of a run occurs at least once in
each of its periods, which rules out most of a text:

1. A word that occurs fewer times than a run needs periods belongs to no run,
   so it splits its segment. The pieces have fewer words, so more of them become
   too rare; this goes on until nothing changes.
2. The surviving segments are scanned for lags. In a run, a phrase at least as
   long as the period comes again exactly one period later. Phrases of 1, 2, 4,
   ... words find the periods of more than half their length, and consecutive
   places with one lag are one run, from its first word to its last.

Words are compared as numbers given in order of appearance, never as hashes.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from fractions import Fraction
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.session import ship_package

LEAST_WORDS = 24
LEAST_PERIODS = 3

RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def number_words(words: list[bytes]) -> np.ndarray:
    """A number for each word, equal for equal words."""
    numbers: defaultdict[bytes, int] = defaultdict(count().__next__)
    return np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))


def frequent_segments(words: np.ndarray, least_count: int, least_words: int) -> list[tuple[int, int]]:
    """(first, end) of the segments of ``least_words`` or more in which every word occurs ``least_count`` times.

    The pieces of a split are counted anew, except the longest, whose counts are
    what the others leave over. So the work stays near the length of the text,
    however the splits fall.
    """
    found, first, end = [], 0, len(words)
    order = np.argsort(words, kind="stable")
    places = words[order] * len(words) + order  # by word, then place
    counts = np.bincount(words)
    suspects = np.arange(len(counts))
    while end - first >= least_words:
        rare = suspects[(counts[suspects] > 0) & (counts[suspects] < least_count)]
        if not len(rare):
            found.append((first, end))
            break
        at = np.searchsorted(places, rare * len(words) + first)
        cuts = np.sort(np.concatenate([order[at[counts[rare] > k] + k] for k in range(least_count - 1)]))
        starts, ends = np.r_[first, cuts + 1], np.r_[cuts, end]
        longest = int(np.argmax(ends - starts))
        for piece in np.flatnonzero(ends - starts >= least_words).tolist():
            if piece != longest:
                _, own = np.unique(words[starts[piece]:ends[piece]], return_inverse=True)
                found += [(int(starts[piece]) + a, int(starts[piece]) + b) for a, b in frequent_segments(own, least_count, least_words)]
        suspects, times = np.unique(np.r_[words[first:starts[longest]], words[ends[longest]:end]], return_counts=True)
        counts[suspects] -= times
        first, end = int(starts[longest]), int(ends[longest])
    return found


def lagged_runs(words: np.ndarray, least_words: int, least_periods: int) -> list[tuple[int, int, int]]:
    """(start, length, period) of the runs in a segment."""
    found, phrase, size = [], words, 1
    while True:
        order = np.argsort(phrase, kind="stable")
        lag, again = np.diff(order), np.diff(phrase[order]) == 0
        if not again.any():
            return found
        near = again & (lag > size // 2) & (lag <= size)
        at, lag = order[:-1][near], lag[near]
        by_place = np.argsort(at)
        at, lag = at[by_place], lag[by_place]
        breaks = np.flatnonzero((np.diff(at) != 1) | (np.diff(lag) != 0))
        if len(at):
            start, last = np.r_[0, breaks + 1], np.r_[breaks, len(at) - 1]
            length = at[last] - at[start] + lag[start] + size
            long = length >= np.maximum(least_words, least_periods * lag[start])
            found += zip(at[start][long].tolist(), length[long].tolist(), lag[start][long].tolist())
        if least_periods * (size + 1) > len(words):
            return found
        number = np.empty(len(phrase), dtype=np.int64)
        number[order] = np.r_[0, np.cumsum(~again)]
        phrase, size = number[:-size] * len(words) + number[size:], 2 * size


def find_runs(words: np.ndarray, least_words: int = LEAST_WORDS, least_periods: int = LEAST_PERIODS) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run of a text's numbered words, by start, then period."""
    runs = []
    for first, end in frequent_segments(words, least_periods, least_words):
        runs += [(first + start, length, period) for start, length, period in lagged_runs(words[first:end], least_words, least_periods)]
    return sorted(runs, key=lambda run: (run[0], run[2]))


def strongest_run(runs: list[tuple[int, int, int]]) -> tuple[int, int, int]:
    """The run that repeats its period most often; the first of equal ones, then the one with the shortest period."""
    return min(runs, key=lambda run: (-Fraction(run[1], run[2]), run[0], run[2]))


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words outside all runs and in the first period of each, unless another run drops them, joined by one space."""
    change = np.zeros(len(words) + 1, dtype=np.int64)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    return b" ".join(words[i] for i in np.flatnonzero(np.cumsum(change)[:-1] == 0))


def _scanner(least_words: int, least_periods: int):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, best, texts = [], [], []
            for text in batch.column(1):
                words = text.as_buffer().to_pybytes().split() if text.is_valid else []
                runs = find_runs(number_words(words), least_words, least_periods)
                found.append([dict(zip(("start", "length", "period"), run)) for run in runs])
                best.append(found[-1][runs.index(strongest_run(runs))] if runs else None)
                texts.append(collapse(words, runs) if runs else b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(found, pa.list_(RUN)), pa.array(best, RUN), pa.array(texts, pa.binary()).cast(pa.string())],
                names=["doc_id", "runs", "strongest", "collapsed_text"])
    return scan


def collapse_periodic_runs(docs: DataFrame, least_words: int = LEAST_WORDS, least_periods: int = LEAST_PERIODS) -> DataFrame:
    """Finds the periodic runs of every document and drops all but their first period.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Words are
    runs of bytes other than white space, compared as they are. A run has a
    smallest period, is at least ``least_words`` words and ``least_periods`` (3 or
    more) periods long, and no neighbouring word continues it. Runs may overlap.

    Returns one row per input row: ``doc_id``; ``runs``, an array of ``start``
    (word number from 0), ``length`` and ``period``; ``strongest``, the run with
    most periods (null without runs; of equal ones the first); and
    ``collapsed_text``, the kept words joined by one space. A null or empty text has
    no runs and an empty collapsed text. Repeated rows are treated alike; an empty
    table gives an empty result.
    """
    ship_package(docs.sparkSession)
    run = "struct<start: long, length: long, period: long>"
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _scanner(least_words, least_periods), f"doc_id long, runs array<{run}>, strongest {run}, collapsed_text string")


def run_digests(docs: DataFrame) -> DataFrame:
    """The strongest run of each document, with checksums of all its runs and of the text without their repetitions."""
    found = collapse_periodic_runs(docs)
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"].cast("string"), r["length"].cast("string"),
                                                                r["period"].cast("string")), F.lit("\n")))
    best = [F.col(f"strongest.{name}").alias(name) for name in ("start", "length", "period")]
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), *best,
        F.expr("1000 * strongest.length div strongest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed_text", 256).alias("collapsed_sha256"))
