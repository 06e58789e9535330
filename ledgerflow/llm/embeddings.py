"""Near-duplicate embeddings by random-hyperplane sign hashing.

Equal vectors of a label form one class. Each class is hashed by the signs of
its products with random hyperplanes, in several tables. Classes that agree on
all signs of a table share a bucket; only those vectors are moved. Large buckets
are compared in blocks, and small ones share a task's batch, since most hold two
or three vectors. Cosines are exact, in double precision. A pair is counted in the
first table in which it meets, so no pair is ever written.

Vectors that are not alike also agree on all signs at times. The number of signs
grows with the vectors of the largest label, so that a bucket holds about one
such stranger at any size; the number of tables follows from the signs and the
share of links that may be missed.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.components import linked_groups
from ledgerflow.session import materialize, ship_package
from ledgerflow.sources.tables import read_table

#: Signs of a table for labels of up to 2**18 vectors; each doubling needs one more.
LEAST_SIGNS = 18
#: The share of pairs right at the threshold that may meet in no table.
MISSED = 0.0027
BLOCK_MEMBERS = 512
#: Vectors that one call compares, on average; a block adds at most twice BLOCK_MEMBERS to them.
BATCH_MEMBERS = 4096

#: Vectors that are multiplied with all planes at once.
PRODUCT_ROWS = 1024


def table_shape(vectors: int, cosine: float) -> tuple[int, int]:
    """(tables, signs per table) for labels of up to so many vectors."""
    signs = max(LEAST_SIGNS, (vectors - 1).bit_length())
    agree = min(0.999, 1 - math.acos(max(-1.0, min(1.0, cosine))) / math.pi) ** signs
    return math.ceil(math.log(MISSED) / math.log1p(-agree)), signs


@cache
def _planes(size: int, count: int) -> np.ndarray:
    return np.random.default_rng(size).standard_normal((size, count))


def sign_codes(vectors: np.ndarray, tables: int, signs: int) -> np.ndarray:
    """The sign pattern of every vector in every table, as one integer each."""
    planes, kind = _planes(vectors.shape[1], tables * signs), np.int32 if signs < 32 else np.int64
    codes = np.empty((len(vectors), tables), dtype=kind)
    for at in range(0, len(vectors), PRODUCT_ROWS):
        positive = (vectors[at:at + PRODUCT_ROWS] @ planes > 0).reshape(-1, tables, signs)
        codes[at:at + PRODUCT_ROWS] = positive @ (1 << np.arange(signs, dtype=kind))
    return codes


def _vector_hasher(tables: int, signs: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def hash_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _hash_vectors(batch, tables, signs)
    return hash_vectors


def _hash_vectors(batch: pa.RecordBatch, tables: int, signs: int) -> pa.RecordBatch:
    n = batch.num_rows
    keys, vectors, codes = [None] * n, [None] * n, [None] * n
    by_size: dict[int, list[int]] = {}
    rows = batch.column(2).to_pylist()
    labels = batch.column(1)
    for i, row in enumerate(rows):
        if row and labels[i].is_valid and None not in row:
            by_size.setdefault(len(row), []).append(i)
    for at in by_size.values():
        raw = np.array([rows[i] for i in at], dtype=np.float64)
        top = np.abs(raw).max(axis=1)
        good = np.isfinite(top) & (top > 0)
        at, raw = np.array(at)[good], raw[good] / top[good, None]
        unit = raw / np.linalg.norm(raw, axis=1, keepdims=True)
        for i, vector, code in zip(at, unit, sign_codes(unit, tables, signs)):
            vectors[i] = vector.tobytes()
            keys[i] = hashlib.blake2b(vectors[i], digest_size=16).digest()
            codes[i] = code
    kind = pa.int32() if signs < 32 else pa.int64()
    return pa.RecordBatch.from_arrays(
        [batch.column(0), labels, pa.array(keys, pa.binary()), pa.array(vectors, pa.binary()), pa.array(codes, pa.list_(kind))],
        names=["vec_id", "label", "vector_key", "vector", "codes"])


def _lowest_reached(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For each of n places, the lowest place that the links between i and j reach."""
    root = np.arange(n)
    while True:
        lower = root.copy()
        np.minimum.at(lower, i, root[j])
        np.minimum.at(lower, j, root[i])
        lower = lower[lower]
        if (lower == root).all():
            return root
        root = lower


def _batch_links(cosine: float, tables: int, signs: int) -> Callable[[pa.Table], pa.Table]:
    """Compares the vectors of each block of a batch of whole blocks."""
    def link(members: pa.Table) -> pa.Table:
        members = members.sort_by([(c, "ascending") for c in ("bucket", "a", "b", "node")])
        node, own, copies, table, *block = (
            members.column(c).to_numpy() for c in ("node", "own", "copies", "table", "bucket", "a", "b"))
        vectors = members.column("vector").to_pylist()
        cuts = np.flatnonzero(np.any([c[1:] != c[:-1] for c in block], axis=0)) + 1
        codes = np.zeros((len(node), tables), dtype=np.int64)
        lefts, rights = [cuts[:0]], [cuts[:0]]
        for start, stop in zip([0, *cuts], [*cuts, len(node)]):
            unit = np.frombuffer(b"".join(vectors[start:stop]), np.float64).reshape(stop - start, -1)
            i, j = np.nonzero(np.triu(unit @ unit.T >= cosine, 1))
            if len(i):
                codes[start:stop] = sign_codes(unit, tables, signs)
                lefts.append(i + start)
                rights.append(j + start)
        i, j = np.concatenate(lefts), np.concatenate(rights)
        root = node[_lowest_reached(len(node), i, j)]
        counted = (block[1][i] == block[2][i]) | (own[i] != own[j])
        for earlier in range(tables):
            counted &= (table[i] <= earlier) | (codes[i, earlier] != codes[j, earlier])
        i, j = i[counted], j[counted]
        links = (np.bincount(i, copies[j], len(node)) + np.bincount(j, copies[i], len(node))).astype(np.int64)
        told = (links > 0) | (root != node)
        return pa.table({"node": node[told], "root": root[told], "links": links[told]},
                        schema=pa.schema([("node", pa.int64()), ("root", pa.int64()), ("links", pa.int64())]))
    return link


def similar_vectors(embeddings: DataFrame, cosine: float = 0.93) -> DataFrame:
    """Groups vectors of equal label whose cosine is at least ``cosine``.

    ``embeddings`` needs ``vec_id``, ``label`` and ``embedding``. Returns one
    row per vector: ``vec_id``, ``n_links`` (other vectors linked directly,
    copies included), ``component_id`` (smallest vec_id that links reach,
    itself included), ``kept`` (vec_id is component_id). A vector that is
    null, empty, zero, or holds null or non-finite values, or has no label, is
    linked with nothing; so are vectors of different lengths. Repeated rows
    are copies. Every reported link is exact; a pair at the threshold meets in
    some table with a probability of 0.997, a closer one with more. A lower
    ``cosine`` needs more tables: 56 at 0.93, about 360 at 0.8.
    """
    ship_package(embeddings.sparkSession)
    source = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("string").alias("label"),
                               F.col("embedding").cast("array<double>").alias("embedding"))
    largest = source.where("label is not null").groupBy("label").count().agg(F.max("count")).first()[0] or 1
    tables, signs = table_shape(largest, cosine)
    columns = f"vec_id long, label string, vector_key binary, vector binary, codes array<{'int' if signs < 32 else 'long'}>"
    hashed = materialize(source.mapInArrow(_vector_hasher(tables, signs), columns), "vectors")
    classes = (hashed.where("vector_key is not null").groupBy("label", "vector_key")
               .agg(F.min("vec_id").alias("lowest"), F.count(F.lit(1)).alias("copies"),
                    F.first("vector").alias("vector"), F.first("codes").alias("codes")))
    classes = materialize(classes.withColumn("node", F.monotonically_increasing_id()), "classes")

    coded = classes.select("node", F.posexplode("codes").alias("table", "code"),
                           "label", F.octet_length("vector").alias("size"))
    coded = coded.select("node", "table", F.xxhash64("label", "size", "table", "code").alias("bucket"))
    shared = (coded.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
              .select("bucket", F.ceil(F.col("n") / BLOCK_MEMBERS).alias("blocks")))
    met = (coded.join(shared, "bucket")
           .withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")))
           .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
           .select("node", "table", "bucket", "own", F.least("own", "other").alias("a"),
                   F.greatest("own", "other").alias("b")))
    met = materialize(met, "met")
    batches = met.count() // BATCH_MEMBERS + 1
    met = met.withColumn("batch", F.pmod(F.xxhash64("bucket", "a", "b"), F.lit(batches)))
    found = met.join(classes.select("node", "copies", "vector"), "node").groupBy("batch").applyInArrow(
        _batch_links(cosine, tables, signs), "node long, root long, links long")
    found = materialize(found, "links")
    groups = linked_groups(found.where("node != root").select(F.col("node").alias("src"), F.col("root").alias("dst")))

    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    named = (classes.select("node", "label", "vector_key", "lowest", "copies").join(links, "node", "left")
             .join(groups, "node", "left").withColumn("component", F.coalesce("component", "node")))
    heads = named.groupBy("component").agg(F.min("lowest").alias("head"))
    named = named.join(heads, "component").select(
        "label", "vector_key", "head", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"))
    component = F.coalesce("head", "vec_id")
    return (hashed.select("vec_id", "label", "vector_key").join(named, ["label", "vector_key"], "left")
            .select("vec_id", F.coalesce("links", F.lit(0).cast("long")).alias("n_links"),
                    component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept")))


def similar_vectors_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings of one label with a cosine of 0.93 or more."""
    return similar_vectors(read_table(spark, tables_dir, "embeddings"), cosine=0.93)
