"""Shards of documents: sizes, mixture, order and unusual rows. All rows are made up."""

import random
from collections import Counter

import pytest

from ledgerflow.llm.sharding import deal_to_shards, write_shards

DOCS = "doc_id long, text string, source string, origin string, draw string, row string, place string, shard string, _blk string"


def table(spark, rows):
    return spark.createDataFrame([(*r, *("own",) * 6) for r in rows], DOCS)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    sizes = {"hot": 400, "b": 150, "c": 61, None: 37, "": 5, "one": 1}
    rows = [(i, "text %d" % i, source) for i, source in enumerate(s for s, n in sizes.items() for _ in range(n))]
    rng.shuffle(rows)
    return rows + [(None, None, "b"), rows[0], rows[0]]


def test_shards_match_the_mixture(spark, rows):
    shards, total = 16, len(rows)
    found = deal_to_shards(table(spark, rows), shards).collect()
    assert Counter((r.doc_id, r.text, r.source) for r in found) == Counter(rows)
    assert {r.draw for r in found} == {"own"}
    slots = {s: sorted(r.slot for r in found if r.shard == s) for s in range(shards)}
    assert all(slots[s] == list(range(len(slots[s]))) for s in slots)
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    sizes, dealt = Counter(r.source for r in found), Counter((r.source, r.shard) for r in found)
    assert all(abs(dealt[source, s] - n / shards) <= 2 + len(sizes) * n / total for source, n in sizes.items() for s in range(shards))
    # In the whole order, every source advances in step with the fractional ranks of its rows.
    seen = Counter()
    for place, row in enumerate(sorted(found, key=lambda r: (r.shard, r.slot))):
        part = (seen[row.source] + 0.5) / sizes[row.source]
        assert abs(part * total - place) <= len(sizes)
        seen[row.source] += 1


def test_shards_do_not_depend_on_partitions(spark, rows):
    first = deal_to_shards(table(spark, rows)).select("doc_id", "shard", "slot").collect()
    again = deal_to_shards(table(spark, rows[::-1]).repartition(7)).select("doc_id", "shard", "slot").collect()
    other = deal_to_shards(table(spark, rows), seed=2).select("doc_id", "shard", "slot").collect()
    assert sorted(first, key=str) == sorted(again, key=str) != sorted(other, key=str)


def test_few_and_no_rows(spark, rows):
    assert deal_to_shards(table(spark, [])).count() == 0
    found = deal_to_shards(table(spark, rows[:3])).collect()
    assert len({r.shard for r in found}) == 3 and {r.slot for r in found} == {0}


def test_written_shards(spark, rows, tmp_path):
    path = str(tmp_path / "shards")
    write_shards(table(spark, rows), path, shards=4)
    written = spark.read.parquet(path)
    assert written.count() == len(rows) and written.select("shard").distinct().count() == 4
