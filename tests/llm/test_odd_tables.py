"""Clashing column names, repeated, null, blank and very long texts, and empty tables. All rows are made up."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from ledgerflow.llm import containment
from ledgerflow.llm.boilerplate import drop_shared_lines
from ledgerflow.llm.containment import contained_items, drop_contaminated
from ledgerflow.llm.mixing import mix_sources
from ledgerflow.llm.near_duplicates import drop_near_duplicates
from ledgerflow.llm.quality import drop_poor

#: Names that the operators give to columns of their own.
CLASHING = ("_a _b _count _hash _id _key _lines _place _places _source _steps _uniform a anchor at b band bucket component copy count doc "
            "first grade item item_id key kept label least leader lines n_words node origin place places present row shared shingle site "
            "steps text_a text_b text_hash uniform").split()
ITEM = "what is the name of the river that runs through the old town of the north"


def docs_of(spark, rows):
    names = ["doc_id long", "text string", "lang string", "source string", "n_chars long"] + [f"{name} string" for name in CLASHING]
    return spark.createDataFrame([(i, t, "en", s, len(t or ""), *("own",) * len(CLASHING)) for i, t, s in rows], ", ".join(names))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    words = ["w%d" % i for i in range(3000)]
    rows = [(i, "\n".join(["shared line"] + [" ".join(rng.choices(words, k=40)) for _ in range(3)]), "s%d" % (i % 7)) for i in range(60)]
    rows += [(100, None, "s1"), (101, "", None), (102, " \n\t ", "s2"), (103, "a" + " " * 1_000_000 + "b" + "\n" * 1_000_000, "s3"),
             (104, "before " + ITEM + " after", "s1"), (105, "yes", "s1"), (106, " ".join(rng.choices(words, k=300_000)), "s1")]
    return rows + [(107, rows[5][1], "s6"), rows[6], rows[6]]


@pytest.fixture(scope="module")
def tables(spark):
    labels = spark.createDataFrame([(i, 1, 0) for i in range(40)], "doc_id long, quality int, toxic int")
    items = spark.createDataFrame([(1, ITEM), (2, "yes"), (None, None), (3, "")], "item_id long, text string")
    return labels, items


def test_stages_keep_all_columns(spark, rows, tables):
    docs, (labels, items) = docs_of(spark, rows), tables
    ids = Counter(i for i, _, _ in rows)
    for left, gone in ((drop_poor(docs, labels), {}), (drop_contaminated(docs, items), {104: 1}),
                       (drop_near_duplicates(docs), {107: 1, 6: 2})):
        assert left.columns == docs.columns and left.where("key != 'own' or `_id` != 'own'").count() == 0
        assert Counter(r.doc_id for r in left.select("doc_id").collect()) == ids - Counter(gone)
    cleaned = drop_shared_lines(docs)
    assert cleaned.columns == [*docs.columns, "n_lines", "n_removed"] and cleaned.where("text like 'shared line%'").count() == 0
    mixed = mix_sources(docs)
    assert set(mixed.columns) == set(docs.columns) and mixed.where("`_key` != 'own' or count != 'own'").count() == 0


def test_smallest_hashes_find_candidates(spark, monkeypatch):
    """Texts that share many shingles with the item, but too few, mostly don't become candidates."""
    rng = random.Random(1)
    words = ["v%d" % i for i in range(400)]
    texts = [" ".join(words[k:k + 15]) for k in rng.sample(range(380), 40)] + [" ".join(words)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    seen = []
    monkeypatch.setattr(containment, "candidates", lambda present, wanted, find=containment.candidates: seen.append(
        (find(present, wanted).count(), present.join(wanted, "shingle").count())) or find(present, wanted))
    item = spark.createDataFrame([(1, " ".join(words))], "item_id long, text string")
    assert [r.doc_id for r in contained_items(docs, item, 99).collect()] == [40]
    (found, shared), = seen
    assert found < len(texts) / 2 < shared


def test_pipeline_on_odd_and_empty_tables(spark, rows, tables, tmp_path):
    for name, some in (("odd", rows), ("empty", [])):
        folder = str(tmp_path / name)
        docs_of(spark, some).write.parquet(f"{folder}/documents.parquet")
        for table, part in zip(("labels", "benchmark"), tables):
            (part if some else part.limit(0)).write.parquet(f"{folder}/{table}.parquet")
        packed = corpus_pipeline.run(spark, folder)
        held = {doc for r in packed.select("doc_ids").collect() for doc in r.doc_ids}
        assert 104 not in held and bool(held) == bool(some)
