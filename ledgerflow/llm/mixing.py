"""Mixing sources to target weights by Poisson replication."""

from __future__ import annotations

from collections.abc import Iterator
from math import lgamma

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.session import materialize, ship_package
from ledgerflow.sources.tables import read_table


def poisson_steps(mean: float) -> tuple[int, np.ndarray]:
    """A first count, and the cumulative Poisson probabilities from it until they reach 1 in double precision.

    Inverting a uniform number u gives the first count plus the number of steps
    that are not above u. Counts so far below the mean that their probability is
    lost in double precision are left out, so a large mean has few steps too.
    """
    if mean <= 0:
        return 0, np.ones(1)
    spread = 12 * np.sqrt(mean) + 40
    first = max(0, int(mean - spread))
    counts = np.arange(first, int(mean + spread), dtype=np.float64)
    logs = np.r_[first * np.log(mean) - mean - lgamma(first + 1), np.log(mean / counts[1:])]
    steps = np.cumsum(np.exp(np.cumsum(logs)))
    steps = np.minimum(steps / steps[-1], 1.0)
    return first, steps[:int(np.argmax(steps >= 1.0)) + 1]


def _with_steps(tables: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for table in tables:
        first, steps = zip(*map(poisson_steps, table["rate"])) if len(table) else ((), ())
        yield table.assign(first=first, steps=steps)


def source_rates(docs: DataFrame, weights: DataFrame | None = None, evenness: float = 0.5) -> DataFrame:
    """(source, rate): how often documents of each source repeat on average.

    Sizes are in characters. ``weights`` (``source``, ``weight``) gives the
    share each source should have of the result; sources it does not name, or
    names with null, go. Without it, shares follow size ** (1 - evenness), so 0
    keeps the shares and 1 makes all sources equal. The result is as long as the
    input on average. A source without any text keeps its rows as they are.
    """
    sizes = docs.groupBy("source").agg(F.coalesce(F.sum(F.length("text")), F.lit(0)).cast("double").alias("size"))
    sizes = materialize(sizes, "sizes")
    if weights is None:
        shares = sizes.withColumn("weight", F.pow("size", F.lit(1.0 - evenness)))
    else:
        given = weights.groupBy(F.col("source").alias("_source")).agg(F.sum("weight").cast("double").alias("weight"))
        shares = sizes.join(given, F.col("source").eqNullSafe(F.col("_source"))).where("weight is not null")
    total_size = sizes.agg(F.sum("size")).first()[0] or 0.0
    total_weight = shares.where("size > 0").agg(F.sum("weight")).first()[0] or 1.0
    rate = F.when(F.col("size") > 0, F.col("weight") / total_weight * total_size / F.col("size"))
    return shares.select("source", F.coalesce(rate, F.lit(1.0)).alias("rate"))


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, evenness: float = 0.5, seed: int = 17) -> DataFrame:
    """``docs`` repeated to the target weights and shuffled over the whole result.

    Each document draws a Poisson count whose mean is the repetition rate of
    its source: a hash of the seed, its id and its text gives a uniform number,
    and the cumulative probabilities turn that into a count. The same seed gives
    the same result however the rows are partitioned. Every copy then gets a
    hashed place, which spreads and sorts the rows. Adds ``copy`` (1, 2, ...);
    other columns stay. Null sources are one more source. Repeated rows draw
    the same count. An empty table gives an empty result.
    """
    ship_package(docs.sparkSession)
    rates = source_rates(docs, weights, evenness)
    # Written first, so that Spark joins by the measured size of the table.
    steps = materialize(rates.mapInPandas(_with_steps, "source string, rate double, first long, steps array<double>"), "rates")
    steps = steps.select(F.col("source").alias("origin"), "first", "steps")
    key = F.xxhash64(F.lit(seed), "doc_id", "text")
    docs = docs.drop("copy")
    # The row travels as one column, so that its column names never clash with those used here.
    drawn = docs.select(F.struct(*docs.columns).alias("row"), F.col("source").cast("string").alias("source"), key.alias("key"))
    uniform = F.shiftrightunsigned("key", 11) / F.lit(float(1 << 53))
    count = F.col("first") + F.size(F.filter("steps", lambda step: step <= F.col("uniform")))
    copies = (drawn.withColumn("uniform", uniform).join(steps, F.col("source").eqNullSafe(F.col("origin")))
              .select("row", "key", count.alias("count")).where("count > 0")
              .select("row", "key", F.explode(F.sequence(F.lit(1), F.col("count").cast("int"))).alias("copy"))
              .withColumn("place", F.xxhash64("key", "copy")))
    return copies.repartition("place").sortWithinPartitions("place").select("row.*", "copy")


def mixed_sources_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents with their sources evened out half way, shuffled."""
    return mix_sources(read_table(spark, tables_dir, "documents"))
