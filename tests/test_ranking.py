"""Skew-safe numbering against a plain Python numbering of the same rows."""

import random

from pyspark.sql import functions as F

from ledgerflow.operators.ranking import exclusive_prefix_sum, row_rank


def test_prefix_sum_with_a_hot_group(spark):
    rng = random.Random(11)
    rows = [("hot", f"k{rng.randint(0, 500):04d}", i, rng.randint(0, 6)) for i in range(6000)]
    rows += [(f"g{g}", f"k{rng.randint(0, 50):04d}", i, rng.randint(0, 6)) for g in range(40) for i in range(30)]
    rows += [rows[5], rows[5], rows[7000 - 100]]  # exact repeats tie on every key
    df = spark.createDataFrame(rows, "grp string, key string, seq long, w long")
    got = exclusive_prefix_sum(df, ["grp"], ["key", "seq"], "before", weight=F.col("w"), partitions=7).collect()
    expected = {}
    for grp in {r[0] for r in rows}:
        total = 0
        for r in sorted((r for r in rows if r[0] == grp), key=lambda r: (r[1], r[2])):
            expected.setdefault(r, []).append(total)
            total += r[3]
    seen = {}
    for r in got:
        seen.setdefault((r.grp, r.key, r.seq, r.w), []).append(r.before)
    assert {k: sorted(v) for k, v in seen.items()} == {k: sorted(v) for k, v in expected.items()}


def test_row_rank_is_gap_free(spark):
    df = spark.range(0, 5000).select((F.col("id") % 3).alias("g"), (F.col("id") * 7 % 1000).alias("o"), "id")
    ranked = row_rank(df, ["g"], ["o", "id"], "r", partitions=5)
    per_group = ranked.groupBy("g").agg(F.min("r").alias("lo"), F.max("r").alias("hi"), F.count("*").alias("n"),
                                        F.countDistinct("r").alias("d")).collect()
    for r in per_group:
        assert r.lo == 1 and r.hi == r.n == r.d
    rows = ranked.collect()
    for g in (0, 1, 2):
        ordered = sorted((r.o, r.id) for r in rows if r.g == g)
        by_rank = [(r.o, r.id) for r in sorted((r for r in rows if r.g == g), key=lambda r: r.r)]
        assert by_rank == ordered
