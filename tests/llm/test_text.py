"""Line, passage, licence and URL operators against brute-force results on small made-up rows."""

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np

from ledgerflow.llm import passages
from ledgerflow.llm.boilerplate import drop_shared_lines
from ledgerflow.llm.fm_index import FMIndex
from ledgerflow.llm.licenses import NOTICES, align, increasing, license_notices
from ledgerflow.llm.passages import drop_repeated_passages
from ledgerflow.llm.url_trust import URL_RULES, judge_urls, spread_trust

DOCS = "doc_id long, text string, source string, n_lines string, line string"


def table(spark, rows):
    return spark.createDataFrame([(*r, "own", "own") for r in rows], DOCS)


def test_shared_lines(spark):
    lines = ["line %d" % i for i in range(40)]
    rng = random.Random(1)
    rows = [(i, "\n".join(rng.choice(lines[:1 + i % 40]) + rng.choice(("", " ", "\r")) for _ in range(6)) + "\n\nend %d" % i, "s%d" % (i % 9))
            for i in range(60)]
    rows += [(None, None, "s1"), (70, "", "s1"), (71, "line 0\nline 39", None), rows[3], rows[3]]
    sites = defaultdict(set)
    for _, text, site in rows:
        for line in (text or "").split("\n"):
            if site and line.strip():
                sites[line.strip()].add(site)
    want = []
    for doc, text, _ in rows:
        kept = None if text is None else [x for x in text.split("\n") if len(sites[x.strip()]) < 5]
        n = 0 if text is None else text.count("\n") + 1
        want.append((doc, None if text is None else "\n".join(kept), n, n - len(kept or [])))
    found = drop_shared_lines(table(spark, rows))
    assert found.columns == ["doc_id", "text", "source", "line", "n_lines", "n_removed"]
    assert sorted(((r.doc_id, r.text, r.n_lines, r.n_removed) for r in found.collect()), key=str) == sorted(want, key=str)
    assert drop_shared_lines(table(spark, [])).count() == 0


def test_fm_index_counts_like_a_scan():
    rng = np.random.default_rng(1)
    text = np.r_[rng.integers(1, 4, 300), 0]
    index = FMIndex(text, 12)
    ends = np.arange(20, 300)
    found = index.reach(ends, ends - 11)
    for end, start in zip(ends, found):
        grams = lambda size: sum((text[i:i + size] == text[end - size + 1:end + 1]).all() for i in range(len(text) - size + 1))
        assert start == end + 1 or grams(end - start + 1) > 1
        assert start == end - 11 or grams(end - start + 2) == 1


def test_repeated_passages(spark, monkeypatch):
    rng = random.Random(6)
    words = lambda n: ["w%d" % rng.randrange(3000) for _ in range(n)]
    shared = [words(n) for n in (34, 35, 36, 90, 400)]
    rows = [(None, None, "a"), (900, "", "a"), (901, "A b", "a"), (902, "same " * 200, "a"), (903, " ".join(words(50) * 2), "a")]
    for i in range(60):
        text = words(20)
        for part in rng.sample(shared, 2):
            part = list(part)
            if i % 4 == 0:
                part[rng.randrange(len(part))] = "changed%d" % i
            text += part + words(rng.choice((0, 3, 40)))
        rows.append((i, rng.choice((" ", "\n", " \t")).join(text), "a"))
    rows += [rows[9], rows[9]]
    split = [(t or "").split() for _, t, _ in rows]
    seen = Counter(tuple(w[i:i + 35]) for w in split for i in range(len(w) - 34))
    want = []
    for (doc, _, _), own in zip(rows, split):
        gone = {j for i in range(len(own) - 34) if seen[tuple(own[i:i + 35])] > 1 for j in range(i, i + 35)}
        kept = " ".join(w for i, w in enumerate(own) if i not in gone)
        want.append((doc, len(own), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
    for common in (passages.COMMON_ANCHOR, 2):  # as they are, and with anchors extended
        monkeypatch.setattr(passages, "COMMON_ANCHOR", common)
        found = drop_repeated_passages(table(spark, rows)).collect()
        assert sorted(((r.doc_id, r.n_words, r.n_removed, r.kept_sha256) for r in found), key=str) == sorted(want, key=str)
    assert drop_repeated_passages(table(spark, [])).count() == 0


def test_alignment():
    assert [[3, 1, 2, 5, 4][i] for i in increasing([3, 1, 2, 5, 4])] in ([1, 2, 4], [1, 2, 5])
    assert align([9, 1, 2, 3, 7, 4, 5], [1, 2, 8, 3, 4, 5]) == [(1, 0), (2, 1), (3, 3), (5, 4), (6, 5)]
    assert align([], [1]) == align([1], []) == []


def test_license_notices(spark):
    notices = [(name, notice) for name, texts in sorted(NOTICES.items()) for notice in texts]
    rows = [(i, "made up text before. %s And after it." % notice, name) for i, (name, notice) in enumerate(notices)]
    changed = [(1000, "Licensed under the APACHE licence, version 2.0", "Apache-2.0")]
    clean = [(2000, None, "a"), (2001, "", "a"), (2002, "the work is under the public version of the licence " * 30, "a")]
    found = license_notices(table(spark, rows + changed + clean)).collect()
    assert sorted((r.doc_id, r.license) for r in found) == [(i, name) for i, _, name in rows + changed]
    assert all(r.coverage == 1 and r.first_word == 4 for r in found if r.doc_id < 1000)
    assert license_notices(table(spark, [])).count() == 0


def test_license_notices_tell_licences_apart(spark):
    texts = {
        "Released under the BSD License.": ["BSD"], "Licensed under CC BY 4.0.": ["CC-BY-4.0"], "Licensed under CC BY-NC-SA 4.0.": ["CC-BY-NC-SA-4.0"],
        "This work is licensed under the GNU General Public License, version 2.": ["GPL-2.0"],
        "This work is licensed under the GNU Lesser General Public License, version 3.": ["LGPL-3.0"],
        "SPDX-License-Identifier: MIT": ["MIT"], "// SPDX-License-Identifier: MIT-0": ["MIT-0"], "SPDX-License-Identifier: GPL-3.0-or-later": ["GPL-3.0"],
        "Shared as Creative Commons Attribution-Share Alike 4.0 International": ["CC-BY-SA-4.0"],
        "Not released under the MIT License.": [], "It is not licensed under CC BY 4.0.": [],
        "Released under the Foo License.": [], "Licensed under the Apache License, Version 1.1.": [],
        "Copyright 2020 A. All rights reserved. Distributed under the terms of the MIT license.": ["All-Rights-Reserved", "MIT"],
    }
    found = license_notices(table(spark, [(i, text, "a") for i, text in enumerate(texts)])).collect()
    assert [sorted(r.license for r in found if r.doc_id == i) for i in range(len(texts))] == list(texts.values())


def test_url_verdicts(spark):
    urls = [
        ("https://a.Example.ORG/es/1?x", "example.org/es/", "block"), ("https://example.org/en/17", "example.org/en/1", "block"),
        ("https://example.org/en/2", "org/", "allow"), ("http://x.com/fr/", "com/fr/", "allow"), ("http://x.com/de/9", "com/de/", "block"),
        ("http://notcom/de/9", None, "allow"), ("http://b.org?q=/", None, "allow"), (None, None, "allow"), ("no scheme/", None, "allow"),
        # Made-up pages: one host is only linked with a blocked one, one only with an allowed one.
        ("http://bad.net/1", None, "block"), ("http://good.net/1", None, "allow"),
    ]
    pages = [(i, u, None) for i, (u, _, _) in enumerate(urls)]
    pages[9] = (9, urls[9][0], '<a href="http://x.de.com/de/1">x</a>')
    pages += [(50, "http://x.de.com/de/2", ""), (51, "http://c.org/1", "<a href='//good.net/x'>"), (51, "http://c.org/1", None)]
    rules = spark.createDataFrame(list(URL_RULES), "verdict string, host string, path string")
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    found = {r.page_id: r for r in judge_urls(frame, rules).collect()}
    assert [(found[i].rule, found[i].verdict) for i in range(len(urls))] == [(r, v) for _, r, v in urls]
    assert (found[0].host, found[0].path, found[7].host, found[8].path) == ("a.example.org", "/es/1", "", "")
    assert judge_urls(frame, rules).count() == len(pages) and judge_urls(frame.limit(0), rules).count() == 0


def test_trust_matches_dense_pagerank(spark):
    links = [("a", "b"), ("b", "c"), ("c", "a"), ("a", "c"), ("d", "a")]
    names = "abcd"
    move = np.zeros((4, 4))
    for src, dst in links:
        move[names.index(dst), names.index(src)] = 1 / sum(s == src for s, _ in links)
    seed = np.array([1.0, 0, 0, 1.0]) / 2
    trust = 0.15 * seed
    distrust, bad = np.zeros(4), np.array([0, 1.0, 0, 0])
    back = (move.T > 0) / np.maximum((move.T > 0).sum(axis=0), 1)
    for _ in range(200):
        trust = 0.15 * seed + 0.85 * move @ trust
        distrust = 0.15 * bad + 0.85 * back @ distrust
    seeds = spark.createDataFrame([("a", 1.0, 0.0), ("d", 1.0, 0.0), ("b", 0.0, 1.0)], "host string, trusted double, blocked double")
    scores = {r.host: r for r in spread_trust(spark.createDataFrame(links, "src string, dst string"), seeds).collect()}
    assert np.allclose([scores[n].trust for n in names], trust, atol=1e-3)
    assert np.allclose([scores[n].distrust for n in names], distrust, atol=1e-3)


def test_distrust_follows_long_chains(spark):
    """Made-up pages: each host links only to the next one, and the last of 15 is blocked."""
    pages = [(i, "http://h%d.net/" % i, "<a href='http://h%d.net/'>" % (i + 1)) for i in range(15)] + [(15, "http://h15.net/bad", "")]
    pages += [(20, "http://other.net/", "<a href='http://h20.net/'>")]
    rules = spark.createDataFrame([("block", "h15.net", "/bad")], "verdict string, host string, path string")
    found = judge_urls(spark.createDataFrame(pages, "page_id long, url string, html string"), rules).collect()
    assert {r.page_id: r.verdict for r in found} == {i: "allow" if i == 20 else "block" for i in (*range(16), 20)}
