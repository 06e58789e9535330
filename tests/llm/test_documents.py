"""The document operators against brute-force results on small made-up rows."""

import os
import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from ledgerflow.llm import embeddings, near_duplicates
from ledgerflow.llm.components import linked_groups
from ledgerflow.llm.containment import contained_items, drop_contaminated
from ledgerflow.llm.embeddings import similar_vectors
from ledgerflow.llm.mixing import mix_sources, poisson_steps
from ledgerflow.llm.near_duplicates import (
    ROWS_PER_BAND, band_keys, drop_near_duplicates, minima, near_duplicate_groups)
from ledgerflow.llm.packing import RANK_FILE, best_fit, encode, id_matrix, load_encoding, pack_documents
from ledgerflow.llm.quality import drop_poor, score_quality, fit_quality
from ledgerflow.llm.words import hashed_texts, shingles

DOCS = "doc_id long, text string, source string, node string, component string, bucket long"


def documents(spark, rows):
    """Made-up documents; the extra columns have names that the operators use themselves."""
    return spark.createDataFrame([(i, t, "s%d" % (len(t or "") % 3), "n", "c", 1) for i, t in rows], DOCS)


def sentence(rng, n, words=400):
    return " ".join("w%d" % rng.randrange(words) for _ in range(n))


def near_copies(seed=3):
    rng = random.Random(seed)
    rows = [(None, "no id here at all"), (900, None), (901, ""), (902, " \n\t"), (903, "one"), (904, "ONE"), (905, "one")]
    for base in range(12):
        words = sentence(rng, rng.choice((6, 40, 300))).split()
        for copy in range(5):
            changed = list(words)
            for _ in range(copy * len(words) // 60 + (copy > 3)):
                changed[rng.randrange(len(words))] = "x%d" % rng.randrange(99)
            rows.append((base * 10 + copy, " ".join(changed)))
    return rows + [rows[10], rows[10]]


def grams(text, size):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split()
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def test_words_are_cut_at_white_space_and_text_ends(spark):
    texts = ["a b  cd\n", None, "", "cd a", "ab", "b A", "a b", "x" * 700_000 + " a"]
    hashed = dict(hashed_texts(pa.array(texts)))
    assert [len(hashed[i]) for i in range(len(texts))] == [3, 0, 0, 2, 1, 2, 1, 2]
    assert hashed[0][2] == hashed[3][0] and hashed[0][0] == hashed[3][1] == hashed[7][1] != hashed[5][1]


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicate_groups(spark, size):
    rows = near_copies()
    sets = [grams(t, size) for _, t in rows]
    group = list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
            group = [group[i] if g == group[j] else g for g in group]
    lowest = {g: min((rows[i][0] for i in range(len(rows)) if group[i] == g and rows[i][0] is not None), default=None)
              for g in group}
    want = sorted(((rows[i][0], len(sets[i]), lowest[group[i]], rows[i][0] == lowest[group[i]]) for i in range(len(rows))), key=str)
    found = near_duplicate_groups(documents(spark, rows), size).collect()
    assert sorted(((r.doc_id, r.n_shingles, r.component_id, r.kept) for r in found), key=str) == want
    left = drop_near_duplicates(documents(spark, rows), size)
    assert left.columns == documents(spark, []).columns
    assert left.count() == len({g for i, g in enumerate(group) if sets[i]}) + sum(not s for s in sets)


def test_near_duplicates_among_long_documents_with_the_same_template(spark, monkeypatch):
    """Made-up texts: two are almost only the template; long ones that hold it too fill every bucket the two share."""
    monkeypatch.setattr(near_duplicates, "BLOCK_MEMBERS", 32)
    rng = random.Random(5)
    template = sentence(rng, 50, 10**6)
    texts = [template + " " + sentence(rng, 4, 10**6) for _ in range(2)]
    first, second = (minima(shingles(words, 2)) for _, words in hashed_texts(pa.array(texts)))
    pool = [template.split()[-1], *sentence(rng, 5000, 10**6).split()]
    (_, hashes), = hashed_texts(pa.array([" ".join(pool)]))
    for band in np.flatnonzero(band_keys(first) == band_keys(second)):
        rows = slice(band * ROWS_PER_BAND, (band + 1) * ROWS_PER_BAND)
        for _ in range(60):
            chain = [0]
            while len(chain) < 80:
                after = rng.randrange(1, len(pool))
                if (minima(shingles(hashes[[chain[-1], after]], 2))[rows] >= first[rows]).all():
                    chain.append(after)
            texts.append(" ".join([template, *(pool[i] for i in chain[1:])]))
    found = near_duplicate_groups(documents(spark, enumerate(texts)), 2).where("component_id != doc_id").collect()
    assert [(r.doc_id, r.component_id) for r in found] == [(1, 0)]


def test_work_on_a_large_group_of_near_copies_grows_with_its_size(spark, monkeypatch):
    """Made-up copies of one text, each with one changed word; some form pairs that only link with each other."""
    monkeypatch.setattr(near_duplicates, "BLOCK_MEMBERS", 16)
    monkeypatch.setattr(near_duplicates, "BRIDGE_SHARE", 4)
    dealt = []
    monkeypatch.setattr(near_duplicates, "meetings", lambda members, group, deal=near_duplicates.meetings: dealt.append(
        deal(members, group).count()) or deal(members, group))
    rng, counts = random.Random(4), []
    words = sentence(rng, 200, 10**6).split()
    for copies in (200, 400):
        texts = [" ".join([*words[:k % 200], "x%d" % k, *words[k % 200 + 1:]]) for k in range(copies)]
        for k in range(3):
            other = [*words[:140], *sentence(rng, 60, 10**6).split()]
            texts += [" ".join(other), " ".join([*other[:-1], "y"])]
        found = near_duplicate_groups(documents(spark, enumerate(texts)), 2).collect()
        lowest = {r.doc_id: r.component_id for r in found}
        assert lowest == {i: 0 if i < copies else i - (i - copies) % 2 for i in range(len(texts))}
        counts.append(sum(dealt))
        dealt.clear()
    assert counts[1] < 2.6 * counts[0] + 100


def test_marks_keep_all_wanted_documents_and_few_others(spark):
    source = spark.range(20_000).selectExpr("if(id = 7, null, id) doc_id", "xxhash64(id) text_hash", "'t' text")
    wanted = source.where("text_hash % 10 = 0 or doc_id is null").select("doc_id", "text_hash")
    left = near_duplicates._marked(source, wanted)
    assert left.columns == source.columns and wanted.exceptAll(left.select("doc_id", "text_hash")).isEmpty()
    assert left.count() < wanted.count() + 20
    assert near_duplicates._marked(source, wanted.limit(0)).isEmpty()


def test_long_words_of_one_pattern_differ():
    pattern = "a"
    while len(pattern) < 4096:
        pattern += pattern.translate(str.maketrans("ab", "ba"))
    other = pattern.translate(str.maketrans("ab", "ba"))
    (_, hashes), = hashed_texts(pa.array([f"{pattern} {other} {pattern} {pattern.upper()}"]), fold_case=True)
    assert hashes[0] != hashes[1]
    assert hashes[0] == hashes[2] == hashes[3]


def test_linked_groups(spark):
    rng = random.Random(8)
    links = [(i, i + 1) for i in range(100, 140)] + [(200, i) for i in range(201, 260)] + [(7, 7), (None, 5), (5, None)]
    links += [(rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(60)]
    group = {n: n for link in links for n in link if None not in link and link[0] != link[1]}
    for _ in links:
        for a, b in links:
            if a in group and b in group:
                group[a] = group[b] = min(group[a], group[b])
    rng.shuffle(links)
    edges = spark.createDataFrame(links, "src long, dst long")
    assert sorted(map(tuple, linked_groups(edges).collect())) == sorted(group.items())
    assert linked_groups(edges.limit(0)).count() == 0


def test_more_vectors_get_more_signs_and_keep_their_links():
    rng = np.random.default_rng(2)
    first, noise = rng.normal(size=(2, 3000, 32))
    first /= np.linalg.norm(first, axis=1, keepdims=True)
    noise -= (noise * first).sum(axis=1, keepdims=True) * first
    second = 0.93 * first + (1 - 0.93 ** 2) ** 0.5 * noise / np.linalg.norm(noise, axis=1, keepdims=True)
    assert embeddings.table_shape(1000, 0.93) == (56, 18)
    for vectors, least in ((1000, 18), (1 << 24, 24), (1 << 33, 33)):
        tables, signs = embeddings.table_shape(vectors, 0.93)
        assert signs == least
        met = (embeddings.sign_codes(first, tables, signs) == embeddings.sign_codes(second, tables, signs)).any(axis=1)
        assert met.mean() > 0.99


@pytest.mark.parametrize("block, batch", [(embeddings.BLOCK_MEMBERS, embeddings.BATCH_MEMBERS), (2, 50)])
def test_similar_vectors(spark, monkeypatch, block, batch):
    monkeypatch.setattr(embeddings, "BLOCK_MEMBERS", block)
    monkeypatch.setattr(embeddings, "BATCH_MEMBERS", batch)
    rng = np.random.default_rng(5)
    rows = []
    for base in range(20):
        center = rng.normal(size=16)
        for copy in range(4):
            rows.append((len(rows), "ab"[base % 2], (center + copy * 0.12 * rng.normal(size=16)).tolist()))
    rows += [(len(rows) + k, "a", rows[0][2]) for k in range(3)]
    odd = [(500, None, rows[0][2]), (501, "a", None), (502, "a", [0.0] * 16), (503, "a", [float("nan")] * 16),
           (504, "a", [None] + [1.0] * 15), (505, "a", []), (None, "b", [1.0, 2.0])]
    unit = [np.array(v) / np.linalg.norm(v) for _, _, v in rows]
    linked = np.array([[i != j and a[1] == b[1] and unit[i] @ unit[j] >= 0.93 for j, b in enumerate(rows)]
                       for i, a in enumerate(rows)])
    group = list(range(len(rows)))
    for i, j in zip(*np.nonzero(linked)):
        group = [min(group[i], group[j]) if g in (group[i], group[j]) else g for g in group]
    want = [(i, int(linked[i].sum()), group[i], group[i] == i) for i in range(len(rows))]
    want += [(i, 0, i, True) for i, _, _ in odd]
    table = spark.createDataFrame(rows + odd, "vec_id long, label string, embedding array<double>")
    assert sorted(map(tuple, similar_vectors(table).collect()), key=str) == sorted(want, key=str)


def test_contained_items(spark):
    rng = random.Random(8)
    items = [(i, sentence(rng, rng.choice((5, 12, 60, 200)), 5000)) for i in range(20)] + [(50, "too short"), (51, None), (None, "a b c d e f")]
    rows = [(900, None), (901, ""), (902, "A b C d e F g"), (902, "A b C d e F g")]
    for k, (_, text) in enumerate(items[:20]):
        words = text.split()
        if k % 3:
            words[rng.randrange(len(words))] = "changed"
        rows.append((k, sentence(rng, 50 * k) + " " + " ".join(words) + " " + sentence(rng, 30)))
    want = {(d, i) for d, t in rows for i, x in items if len((x or "").split()) >= 5
            and 100 * len(grams(x, 5) & grams(t, 5)) >= 80 * len(grams(x, 5))}
    table = spark.createDataFrame(items, "item_id long, text string")
    found = contained_items(documents(spark, rows), table).collect()
    assert sorted(((r.doc_id, r.item_id) for r in found), key=str) == sorted(want, key=str)
    left = drop_contaminated(documents(spark, rows), table)
    assert sorted(r.doc_id for r in left.collect()) == sorted(d for d, _ in rows if d not in {x for x, _ in want})


def test_contained_items_of_few_words(spark):
    items = spark.createDataFrame([(1, "Forty two"), (2, "yes"), (3, "a b c d"), (4, "")], "item_id long, text string")
    rows = [(10, "it is forty TWO today"), (11, "forty and two"), (12, "yes"), (13, "x a b c d"), (14, "a b c"), (15, "")]
    found = contained_items(documents(spark, rows), items).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(10, 1), (12, 2), (13, 3)]


def test_poisson_mixing(spark):
    for mean in (0.0, 0.3, 4.0, 2000.0, 1e8):
        first, steps = poisson_steps(mean)
        assert abs(first + (1 - steps).sum() - mean) < 1e-6 * max(1, mean)
        assert len(steps) < 30 * mean ** 0.5 + 100
    rows = [(i, "text %06d" % i, "big" if i % 10 else "small") for i in range(20000)] + [(None, None, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    weights = spark.createDataFrame([("big", 1.0), ("small", 1.0)], "source string, weight double")
    mixed = mix_sources(table, weights)
    counts = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert set(counts) == {"big", "small"} and all(abs(n - 10000) < 500 for n in counts.values())
    again = mix_sources(table.repartition(5), weights)
    assert mixed.exceptAll(again).count() == again.exceptAll(mixed).count() == 0


def test_packing_round_trip(spark):
    rank_file = os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)
    encoding = load_encoding(rank_file)
    rng = random.Random(2)
    rows = [(i, sentence(rng, rng.choice((1, 30, 400)))) for i in range(60)]
    rows += [(100, None), (101, ""), (102, "  \n "), (103, "é" * 3000), (104, "don't  stop\t<|endoftext|>")]
    packed = pack_documents(documents(spark, rows), rank_file, 256).collect()
    parts = {}
    for row, ids in zip(packed, id_matrix([r.ids for r in packed], 256)):
        assert row.lengths[0] == 0 and (ids[row.lengths[-1]:] == encoding.n_vocab).all()
        assert row.resets[:len(row.doc_ids)] == row.lengths[:-1]
        for doc, part, start, stop in zip(row.doc_ids, row.parts, row.lengths, row.lengths[1:]):
            parts[doc, part] = ids[start:stop].tolist()
    texts = {}
    for doc, part in sorted(parts):
        texts[doc] = texts.get(doc, []) + parts[doc, part]
    assert all(ids[-1] == encoding.n_vocab for ids in texts.values())
    assert {d: encoding.decode(ids[:-1]) for d, ids in texts.items()} == {d: t for d, t in rows if t}
    long_text = sentence(rng, 500_000) + "  \n  " + sentence(rng, 9)
    assert encode(encoding, long_text).tolist() == encoding.encode_ordinary(long_text)
    blanks = "a" + " " * 5000 + "b\n" + "\n \t" * 2000 + "\nc" + "\u3000" * 3000
    assert encode(encoding, blanks).tolist() == encoding.encode_ordinary(blanks)
    assert len(encode(encoding, "a" + " " * 2_500_000 + "b")) > 1


def test_best_fit_fills_the_fullest_sequence_that_has_room():
    assert best_fit(np.array([5, 3, 7, 2, 3]), 10) == [[2, 1], [0, 4, 3]]
    assert best_fit(np.array([], dtype=int), 10) == []


def test_quality_on_held_out_rows(spark):
    rng = random.Random(4)
    # Made-up texts: poor ones carry symbols, toxic ones an insult.
    def text(grade):
        words = sentence(rng, 80).split()
        if grade == 1:
            words = [w + "###" for w in words]
        if grade == 0:
            words[rng.randrange(80)] = "scoundrel"
        return " ".join(words)
    grades = [(i, i % 3) for i in range(1200)]
    docs = documents(spark, [(i, text(g)) for i, g in grades] + [(None, None), (5000, "")])
    labels = spark.createDataFrame([(i, int(g != 1), int(g == 0)) for i, g in grades[:800]] + [(None, 1, 0), (3, None, 0)],
                                   "doc_id long, quality int, toxic int")
    left = {r.doc_id for r in drop_poor(docs, labels).collect()}
    right = sum((i in left) == (g == 2) for i, g in grades[800:])
    assert right >= 0.95 * 400 and {None, 5000} <= left
    untold = score_quality(docs, fit_quality(docs, labels.limit(0).selectExpr("doc_id", "1 as grade")))
    assert untold.where("good_chance < 0.7").count() == 0


def test_empty_tables(spark):
    none = documents(spark, [])
    items = spark.createDataFrame([], "item_id long, text string")
    vectors = spark.createDataFrame([], "vec_id long, label int, embedding array<float>")
    rank_file = os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)
    for result in (near_duplicate_groups(none), similar_vectors(vectors), contained_items(none, items),
                   mix_sources(none), pack_documents(none, rank_file)):
        assert result.count() == 0
