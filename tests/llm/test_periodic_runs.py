"""Periodic runs against a scan of every lag. All texts are made up."""

import hashlib
import random

import numpy as np
import pytest

from ledgerflow.llm.periodic_runs import collapse_periodic_runs, find_runs, run_digests


def every_run(words, least_words=24, least_periods=3):
    """Tries every period at every place."""
    found = []
    for q in range(1, len(words) // least_periods + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            size = j + q - i
            smaller = any(all(words[x] == words[x + p] for x in range(i, i + size - p)) for p in range(1, q))
            if j > i and size >= max(least_words, least_periods * q) and not smaller:
                found.append((i, size, q))
            i = j + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def planted(rng, size, letters):
    words = [rng.randrange(letters) for _ in range(size)]
    for _ in range(rng.randrange(3)):
        if size > 30:
            start = rng.randrange(size - 20)
            period = rng.randrange(1, 1 + (size - start) // 3)
            for i in range(start + period, min(size, start + rng.randrange(24, 100))):
                words[i] = words[i - period]
    return words


@pytest.mark.parametrize("least_words, least_periods", [(24, 3), (5, 3), (40, 4)])
def test_runs_equal_a_full_scan(least_words, least_periods):
    rng = random.Random(least_words)
    for _ in range(400):
        words = planted(rng, rng.randrange(160), rng.choice((1, 2, 3, 5, 30)))
        expected = every_run(words, least_words, least_periods)
        assert find_runs(np.array(words, dtype=np.int64), least_words, least_periods) == expected


def test_work_stays_near_the_length():
    """Splits that fall one by one, and a long text of one word, take seconds at most."""
    peeled = np.repeat(np.arange(30_000), 3)[1:]
    assert find_runs(np.r_[peeled, peeled[::-1]]) == []
    assert find_runs(np.zeros(1_000_000, dtype=np.int64)) == [(0, 1_000_000, 1)]


def test_documents(spark):
    rng = random.Random(9)
    texts = [" ".join("w%d" % w for w in planted(rng, rng.randrange(20, 160), rng.choice((2, 5, 30)))) for _ in range(60)]
    texts += [None, "", " \n\t ", "one", "a b " * 30, "A a " * 30 + "\n b " * 30, texts[0], texts[0], " " * 1_000_000 + "x"]
    rows = [(i if i % 7 else None, text, "own", "own") for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, period string")
    expected = []
    for doc, text, *_ in rows:
        words = (text or "").split()
        runs = every_run(words)
        gone = {i for start, size, period in runs for i in range(start + period, start + size)}
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        best = max(runs, key=lambda r: (r[1] / r[2], -r[0], -r[2]), default=(None, None, None))
        lines = "".join("%d,%d,%d\n" % run for run in runs)
        expected.append((doc, len(runs), *best, 1000 * best[1] // best[2] if runs else None,
                         *(hashlib.sha256(t.encode()).hexdigest() for t in (lines, kept))))
    assert sorted(map(tuple, run_digests(docs).collect()), key=str) == sorted(expected, key=str)
    assert collapse_periodic_runs(docs.limit(0)).count() == 0
