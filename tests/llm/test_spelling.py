"""Spelling variants against a comparison of all words. All texts are made up."""

import random
import re
from collections import Counter

import pytest

from ledgerflow.llm import spelling
from ledgerflow.llm.spelling import spelling_variants


def is_near(a, b):
    """Exactly one letter inserted, deleted or replaced."""
    a, b = sorted((a, b), key=len)
    if a == b or len(b) - len(a) > 1:
        return False
    p = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[p + (len(a) == len(b)):] == b[p + 1:]


def variants(texts):
    lowered = ("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in t or "") for t in texts)
    counts = Counter(w for t in lowered for w in re.findall("[a-zÀ-ÿ]+", t) if len(w) >= 7)
    counts = {w: n for w, n in counts.items() if n > 1}
    near = {w: [o for o in counts if is_near(w, o)] for w in counts}
    forms = {w: min(near[w], key=lambda o: (-counts[o], o), default=w) for w in counts}
    forms = {w: form if counts[form] >= 10 * counts[w] else None for w, form in forms.items()}
    rows = []
    for word, n in counts.items():
        root = word
        while forms[root]:
            root = forms[root]
        rows.append((word, forms[word], root, n, len(near[word]), counts.get(forms[word])))
    return sorted(rows, key=str)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    words = ["".join(rng.choice("abcdeéÉ") for _ in range(rng.randrange(5, 12))) for _ in range(40)] + ["z" * 3000, "ab" * 20]
    for word in list(words):
        for _ in range(3):
            at = rng.randrange(len(word))
            words.append(word[:at] + rng.choice(("", "a", "x", word[at] + "a")) + word[at + 1:])
    texts = [" ".join([word] * rng.choice((1, 2, 3, 30, 400))) for word in words]
    chain = ("planting", 1000), ("plantin", 80), ("planti", 9), ("plantinn", 7), ("plantinnn", 2)
    return texts + ["-".join([word.title()] * n) for word, n in chain] + [None, "", "é" * 7, texts[0]]


@pytest.mark.parametrize("group_words", [5_000, 3])
def test_variants_equal_a_comparison_of_all_words(spark, texts, monkeypatch, group_words):
    monkeypatch.setattr(spelling, "GROUP_WORDS", group_words)  # few words a group: the error's place is narrowed
    docs = spark.createDataFrame([(t, "own", "own") for t in texts], "text string, word string, size string")
    found = spelling_variants(docs)
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    rows = sorted(map(tuple, found.collect()), key=str)
    assert rows == variants(texts)
    assert any(root not in (word, form) for word, form, root, *_ in rows)


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([(None,), ("a b",)], "text string")).count() == 0
