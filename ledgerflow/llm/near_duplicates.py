"""Near-duplicate documents by MinHash, confirmed on whole shingle sets.

1. Every text becomes its set of hashed word shingles. Texts with equal sets
   form one class, so exact copies cost nothing further.
2. Each class gets many universal hash minima, cut into bands. Classes that
   agree on a band share a bucket. Every member is compared with a leader of the
   bucket, which settles those that are very close to it: whatever is similar to
   them is near the leader too. Members that don't join the leader's family are
   compared with the others, so a leader that is unlike them hides no link.
   Connected components of the pairs with similar signatures are the families.
3. Inside a family sets are compared exactly, in blocks of members, so a large
   family is spread over many tasks. A few members stand in every block and tie
   the blocks' groups together. Only members outside the family's largest group
   are then compared across blocks, so the work on copies of one text grows with
   their number, not its square. Each block returns a spanning forest of its
   confirmed links, not the links.
4. Connected components of the confirmed links are the groups.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

from ledgerflow.llm.block_links import lowest_linked
from ledgerflow.llm.components import linked_groups
from ledgerflow.llm.words import hashed_texts, mix, shingles
from ledgerflow.session import materialize, ship_package
from ledgerflow.sources.tables import read_table

BANDS = 40
ROWS_PER_BAND = 6
#: Members whose estimated similarity to their leader is lower than this do not join its family.
FAMILY_SIMILARITY = 0.5
#: How far an estimate may lie from the similarity; more than four standard deviations at 0.8.
ESTIMATE_ERROR = 0.12
#: Members of a family or bucket that are compared with each other come from two blocks of about this size.
BLOCK_MEMBERS = 512
#: A block of a family has at most about so many shingles, so very long texts make blocks of fewer members.
BLOCK_SHINGLES = 1 << 22
#: One member in so many of a block stands in all blocks of its family.
BRIDGE_SHARE = 32
#: Bits that mark wanted documents before their texts are shuffled: at most 8 MB, whatever the number of documents.
MARKS = 1 << 26
#: Bucket members that one call compares, on average; a block adds at most twice BLOCK_MEMBERS to them.
BATCH_MEMBERS = 1024
LEADER_ORDERS = 4
_SEEDS = mix(np.arange(1, 2 * BANDS * ROWS_PER_BAND + 1, dtype=np.uint64)).astype(np.uint32)
MULTIPLIERS, SHIFTS = _SEEDS[::2] | np.uint32(1), _SEEDS[1::2]


def minima(items: np.ndarray) -> np.ndarray:
    """The smallest value of the set under each universal hash ``a * x + b`` modulo 2**32."""
    x = (items >> np.uint64(32)).astype(np.uint32)
    lowest = np.full(len(MULTIPLIERS), 0xFFFFFFFF, dtype=np.uint32)
    for at in range(0, len(x), 1024):
        part = x[None, at:at + 1024] * MULTIPLIERS[:, None]
        part += SHIFTS[:, None]
        np.minimum(lowest, part.min(axis=1), out=lowest)
    return lowest


def band_keys(lowest: np.ndarray) -> np.ndarray:
    """One 64-bit bucket key per band."""
    rows = lowest.reshape(BANDS, ROWS_PER_BAND).astype(np.uint64)
    key = np.arange(BANDS, dtype=np.uint64)
    for k in range(ROWS_PER_BAND):
        key = mix(key * np.uint64(0x9E3779B97F4A7C15) + rows[:, k])
    return key.view(np.int64)


SIGNED = "doc_id long, text_hash long, n_shingles long, set_key binary, signature binary, bands array<long>"


def _signer(words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, signatures, bands = [], [], [], []
            for _, hashes in hashed_texts(batch.column(2), fold_case=True):
                items = shingles(hashes, words)
                sizes.append(len(items))
                if len(items):
                    lowest = minima(items)
                    keys.append(hashlib.blake2b(items.tobytes(), digest_size=16).digest())
                    signatures.append((lowest >> np.uint32(8)).astype(np.uint8).tobytes())
                    bands.append(band_keys(lowest))
                else:
                    keys.append(None)
                    signatures.append(None)
                    bands.append(None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
                 pa.array(signatures, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                names=["doc_id", "text_hash", "n_shingles", "set_key", "signature", "bands"])
    return sign


@pandas_udf(DoubleType())
def _agreement(a: pd.Series, b: pd.Series) -> pd.Series:
    """The estimated similarity of two signatures; one byte of each minimum agrees by chance once in 256."""
    if not len(a):
        return pd.Series([], dtype="float64")
    width = BANDS * ROWS_PER_BAND
    x = np.frombuffer(b"".join(a), np.uint8).reshape(-1, width)
    y = np.frombuffer(b"".join(b), np.uint8).reshape(-1, width)
    return pd.Series(((x == y).mean(axis=1) - 1 / 256) / (1 - 1 / 256))


def _signature_links(least: float) -> Callable[[pa.Table], pa.Table]:
    """Links the members of each block of a batch whose estimated similarity is ``least`` or more."""
    width = BANDS * ROWS_PER_BAND
    needed = width * (least * (1 - 1 / 256) + 1 / 256)

    def link(members: pa.Table) -> pa.Table:
        members = members.sort_by([(c, "ascending") for c in ("bucket", "a", "b", "node")])
        node, *block = (members.column(c).to_numpy() for c in ("node", "bucket", "a", "b"))
        signatures = np.frombuffer(b"".join(members.column("signature").to_pylist()), np.uint8).reshape(-1, width)
        cuts = np.flatnonzero(np.any([c[1:] != c[:-1] for c in block], axis=0)) + 1
        root = node.copy()
        for start, stop in zip([0, *cuts], [*cuts, len(node)]):
            own = signatures[start:stop]
            linked = np.array([np.count_nonzero(own == one, axis=1) for one in own]) >= needed
            if np.count_nonzero(linked) > len(own):
                root[start:stop] = node[start:stop][lowest_linked(linked)]
        joined = root != node
        return pa.table({"node": node[joined], "leader": root[joined]},
                        schema=pa.schema([("node", pa.int64()), ("leader", pa.int64())]))
    return link


def meetings(members: DataFrame, group: str) -> DataFrame:
    """Deals members to pairs of blocks, so that each open member meets all others of its group in some (a, b).

    ``members`` has ``node``, the group, ``open`` and ``weight`` (the share of a
    block that it fills). Members that aren't open need not meet each other, so
    a group with few open ones takes few rows. Groups without an open member or
    with only one member are left out.
    """
    blocks = [F.ceil(F.coalesce(F.sum(F.when(which, F.col("weight"))), F.lit(0.0))) for which in (F.col("open"), ~F.col("open"))]
    sizes = members.groupBy(group).agg(
        F.count(F.lit(1)).alias("n"), blocks[0].alias("opened"), blocks[1].alias("closed")).where("n > 1 and opened > 0")
    place = F.xxhash64("node")
    own = F.when(F.col("open"), F.pmod(place, "opened")).otherwise(
        F.col("opened") + F.pmod(place, F.greatest("closed", F.lit(1).cast("long"))))
    end = F.col("opened") + F.when(F.col("open"), F.col("closed")).otherwise(0)
    return (members.join(sizes, group).withColumn("own", own)
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), end - 1)))
            .where("own != other or opened + closed = 1")
            .withColumns({"a": F.least("own", "other"), "b": F.greatest("own", "other")})
            .drop("n", "opened", "closed", "own", "other", "open", "weight"))


def _family_links(classes: DataFrame, percent: int) -> DataFrame:
    """(node, leader) links that join any two classes of a bucket whose similarity is ``percent`` / 100 or more.

    Distances of signatures obey the triangle inequality. So a class similar to a
    settled one is close enough to the leader to be linked with it. Of two that
    are not settled, either both are linked with the leader or they are compared.
    """
    similar = percent / 100 - ESTIMATE_ERROR
    settled = FAMILY_SIMILARITY + 1 - similar
    buckets = classes.select("node", F.posexplode("bands").alias("band", "bucket"))
    order = F.struct(F.xxhash64("node", F.col("band") % LEADER_ORDERS).alias("rank"), "node")
    leaders = buckets.groupBy("bucket").agg(F.min(order).alias("leader"), F.count(F.lit(1)).alias("n")).where("n > 1")
    met = materialize(buckets.join(leaders, "bucket").select("bucket", "node", F.col("leader.node").alias("leader"))
                      .where("node != leader"), "met")
    signature = classes.select("node", "signature")
    compared = materialize(
        met.select("node", "leader").distinct().join(signature, "node")
        .join(signature.select(F.col("node").alias("leader"), F.col("signature").alias("other")), "leader")
        .select("node", "leader", _agreement("signature", "other").alias("similarity")), "compared")

    far = met.join(compared.where(F.col("similarity") < settled), ["node", "leader"]).select(
        "bucket", "node", (F.col("similarity") < FAMILY_SIMILARITY).alias("open"), F.lit(1 / BLOCK_MEMBERS).alias("weight"))
    dealt = materialize(meetings(far, "bucket"), "unsettled")
    batch = F.pmod(F.xxhash64("bucket", "a", "b"), F.lit(dealt.count() // BATCH_MEMBERS + 1))
    direct = (dealt.withColumn("batch", batch).join(signature, "node").groupBy("batch")
              .applyInArrow(_signature_links(similar), "node long, leader long"))
    return compared.where(F.col("similarity") >= FAMILY_SIMILARITY).select("node", "leader").union(direct)


def confirmed_roots(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the lowest index it is linked to, over links with 100 * shared >= percent * union."""
    n, sizes = len(sets), np.array([len(s) for s in sets], dtype=np.float64)
    owner = np.repeat(np.arange(n), sizes.astype(np.int64))
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count > 1
    number = np.cumsum(shared) - 1
    used = shared[column]
    owner, column = owner[used], number[column[used]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((n, n))
    for low in range(0, int(shared.sum()), 4096):
        a, b = np.searchsorted(column, (low, low + 4096))
        block = np.zeros((n, 4096), dtype=np.float32)
        block[owner[a:b], column[a:b] - low] = 1
        common += block @ block.T
    return lowest_linked(100 * common >= percent * (sizes[:, None] + sizes[None, :] - common))


def _confirmer(words: int, percent: int) -> Callable[[pa.Table], pa.Table]:
    def confirm(members: pa.Table) -> pa.Table:
        members = members.sort_by("node")
        node = members.column("node").to_numpy()
        first = np.r_[True, node[1:] != node[:-1]]
        members, node = members.filter(pa.array(first)), node[first]
        sets = [shingles(h, words) for _, h in hashed_texts(members.column("text"), fold_case=True)]
        root = confirmed_roots(sets, percent)
        joined = root != np.arange(len(root))
        return pa.table({"src": node[joined], "dst": node[root[joined]]},
                        schema=pa.schema([("src", pa.int64()), ("dst", pa.int64())]))
    return confirm


def _marked(source: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows of ``source`` whose ``doc_id`` and ``text_hash`` may be in ``wanted``.

    Each wanted document sets one bit. Few others share it, so that most texts
    that no join needs are left out before they are shuffled.
    """
    place = F.pmod(F.xxhash64("doc_id", "text_hash"), F.lit(MARKS)) + 1
    marks = wanted.select(place.alias("place")).groupBy(F.bitmap_bucket_number("place").alias("page")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("marks"))
    byte = F.substring("marks", (F.col("bit") / 8).cast("int") + 1, F.lit(1))
    return (source.withColumn("page", F.bitmap_bucket_number(place)).withColumn("bit", F.bitmap_bit_position(place))
            .join(F.broadcast(marks), "page")
            .where(F.getbit(F.conv(F.hex(byte), 16, 10).cast("long"), (F.col("bit") % 8).cast("int")) == 1)
            .select(source.columns))


def _confirmed_groups(source: DataFrame, members: DataFrame, words: int, percent: int) -> DataFrame:
    """(node, component) over the exact links inside each family of ``members``.

    ``members`` has ``node``, ``family``, ``weight`` and the ``doc_id`` and
    ``text_hash`` that find the text in ``source``.
    """
    def links(dealt: DataFrame) -> DataFrame:
        # eqNullSafe on the id keeps documents without one.
        same = (F.col("s.text_hash") == F.col("m.text_hash")) & F.col("s.doc_id").eqNullSafe(F.col("m.doc_id"))
        return (_marked(source, dealt).alias("s").join(dealt.alias("m"), same).select("node", "text", "family", "a", "b")
                .groupBy("family", "a", "b").applyInArrow(_confirmer(words, percent), "src long, dst long"))

    sizes = members.groupBy("family").agg(F.ceil(F.sum("weight")).alias("blocks"))
    members = materialize(members.join(sizes, "family"), "families")
    bridge = (F.col("blocks") > 1) & (F.pmod(F.xxhash64("node", F.lit(1)), F.col("blocks") * BRIDGE_SHARE) == 0)
    every = F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
    own = F.explode(F.when(bridge, every).otherwise(F.array(F.pmod(F.xxhash64("node"), "blocks"))))
    groups = linked_groups(links(members.withColumn("a", own).withColumn("b", F.col("a"))))

    spread = members.where("blocks > 1").drop("blocks").join(groups, "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    largest = (spread.groupBy("family", "component").agg(F.count(F.lit(1)).alias("n"))
               .groupBy("family").agg(F.max(F.struct("n", "component")).alias("largest")))
    outside = spread.join(largest, "family").withColumn("open", F.col("component") != F.col("largest.component"))
    dealt = materialize(meetings(outside.drop("component", "largest"), "family"), "outside")
    if dealt.isEmpty():
        return groups
    return linked_groups(groups.toDF("src", "dst").union(links(dealt)))


def near_duplicate_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Groups documents whose word-shingle sets have a Jaccard similarity of ``percent`` / 100 or more.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Words
    are runs of bytes other than white space, A-Z read as a-z. A text with
    fewer than ``words`` words has its whole sequence as one shingle. Returns
    one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the
    smallest doc_id that links reach, itself included), ``kept`` (doc_id is
    component_id), ``text_hash`` and ``representative`` (the one text of its
    group that stands for it).

    A null, empty or blank text has no shingles and is linked with nothing.
    Repeated rows are copies of each other and each gets its row. A null
    doc_id never becomes a component_id unless its group has no other.
    """
    ship_package(docs.sparkSession)
    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"), "text")
    signed = materialize(source.mapInArrow(_signer(words), SIGNED), "signatures")

    least = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")).alias("least")
    classes = signed.where("set_key is not null").groupBy("set_key").agg(
        least, *(F.first(c).alias(c) for c in ("signature", "bands", "n_shingles")))
    classes = materialize(classes.withColumn("node", F.monotonically_increasing_id()), "classes")

    families = linked_groups(_family_links(classes, percent), "node", "leader").withColumnRenamed("component", "family")
    weight = F.greatest(F.lit(1 / BLOCK_MEMBERS), F.col("n_shingles") / BLOCK_SHINGLES).alias("weight")
    members = families.join(classes.select("node", "least.doc_id", "least.text_hash", weight), "node")
    groups = _confirmed_groups(source, members, words, percent)

    named = classes.select("node", "set_key", "least").join(groups, "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    heads = named.groupBy("component").agg(F.min("least").alias("head"))
    named = named.join(heads, "component").select("set_key", "head")
    alone = F.col("head").isNull()
    component = F.when(alone, F.col("doc_id")).otherwise(F.col("head.doc_id"))
    return (signed.select("doc_id", "text_hash", "n_shingles", "set_key").join(named, "set_key", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"),
                    F.col("doc_id").eqNullSafe(component).alias("kept"), "text_hash",
                    (alone | (F.col("doc_id").eqNullSafe(F.col("head.doc_id"))
                              & (F.col("text_hash") == F.col("head.text_hash")))).alias("representative")))


def drop_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each near-duplicate group; texts without words all stay.

    Rows that repeat an id and its text are one document. Columns stay as they
    are. An empty table stays empty.
    """
    kept = near_duplicate_groups(docs, words, percent).where("representative").select("doc_id", "text_hash").distinct()
    # The row travels as one column, so that its column names never clash with those used here.
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"), F.struct(*docs.columns).alias("row"))
    same = (F.col("r.text_hash") == F.col("k.text_hash")) & F.col("r.doc_id").eqNullSafe(F.col("k.doc_id"))
    return rows.alias("r").join(kept.alias("k"), same, "left_semi").dropDuplicates(["doc_id", "text_hash"]).select("row.*")


def near_duplicates_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents"), words=2, percent=80)
