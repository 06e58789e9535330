"""Removal of lines that many sites share.

Each line hash gets a HyperLogLog sketch of the sites it occurs on; Spark
merges the sketches as it aggregates. Lines whose estimate is clearly above or
below the threshold are settled by it, those near it get an exact count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.session import materialize
from ledgerflow.sources.tables import read_table

LEAST_SITES = 5
SKETCH_BITS = 12
#: Five standard errors of a sketch with 2 ** SKETCH_BITS registers.
SPREAD_ERROR = 5 * 1.04 / 2 ** (SKETCH_BITS / 2)

LINE_KEY = ["line_a", "line_b"]
TEXT_KEY = ["text_a", "text_b"]


def _pair(value, names: list[str]) -> list:
    """Two independent 64-bit hashes, as one key of 128 bits."""
    return [F.xxhash64(value).alias(names[0]), F.xxhash64(F.lit(1), value).alias(names[1])]


def document_lines(docs: DataFrame, site: str) -> DataFrame:
    """One row per line: the keys of its text and of the line, its place and its site; blank lines are left out."""
    lines = docs.select(F.col(site).cast("string").alias("site"), *_pair(F.col("text"), TEXT_KEY),
                        F.posexplode(F.split("text", "\n", -1)).alias("place", "line"))
    trimmed = F.btrim("line", F.lit(" \t\r\v\f"))
    return lines.withColumn("line", trimmed).where("line != ''").select("site", *TEXT_KEY, "place", *_pair(F.col("line"), LINE_KEY))


def shared_lines(lines: DataFrame, least_sites: int) -> DataFrame:
    """The keys of lines that occur on at least ``least_sites`` sites."""
    spread = lines.where("site is not null").groupBy(*LINE_KEY).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", SKETCH_BITS)).alias("sites"))
    margin = max(1.0, SPREAD_ERROR * least_sites)
    spread = materialize(spread.where(F.col("sites") >= least_sites - margin), "spread")
    clear = spread.where(F.col("sites") > least_sites + margin).select(*LINE_KEY)
    near = spread.where(F.col("sites") <= least_sites + margin).select(*LINE_KEY)
    counted = (lines.where("site is not null").join(near, LINE_KEY).groupBy(*LINE_KEY)
               .agg(F.count_distinct("site").alias("sites")).where(F.col("sites") >= least_sites).select(*LINE_KEY))
    return materialize(clear.union(counted), "boilerplate")


def drop_shared_lines(docs: DataFrame, site: str = "source", least_sites: int = LEAST_SITES) -> DataFrame:
    """``docs`` without the lines that occur on at least ``least_sites`` distinct sites.

    Lines are compared without white space at their ends; blank lines stay. Adds
    ``n_lines`` and ``n_removed``; other columns stay as they are. A null text
    stays null with no lines. A null site counts for no spread, but its lines are
    cleaned too. Repeated rows are cleaned alike. An empty table stays empty.
    """
    # Only hashes are written; the texts are split and hashed once.
    lines = materialize(document_lines(docs, site), "lines")
    shared = shared_lines(lines, least_sites).withColumn("shared", F.lit(True))
    places = (lines.select(*TEXT_KEY, "place", *LINE_KEY).join(shared, LINE_KEY).select(*TEXT_KEY, "place").distinct()
             .groupBy(*TEXT_KEY).agg(F.array_sort(F.collect_list("place")).alias("places")))
    source = docs.drop("n_lines", "n_removed")
    # The row travels as one column, so that its column names never clash with those used here.
    hashed = source.select(F.struct(*source.columns).alias("row"), *_pair(F.col("text"), TEXT_KEY))
    joined = hashed.join(places, TEXT_KEY, "left").select("row", "places", F.split("row.text", "\n", -1).alias("lines"))
    # The kept lines are the runs between removed ones.
    starts = F.concat(F.array(F.lit(0)), F.transform("places", lambda p: p + 1))
    ends = F.concat("places", F.array(F.size("lines")))
    kept = F.flatten(F.zip_with(starts, ends, lambda a, b: F.slice("lines", a + 1, b - a)))
    cleaned = F.when(F.col("places").isNull(), F.col("row.text")).otherwise(F.array_join(kept, "\n"))
    return joined.select(
        *(cleaned.alias(name) if name == "text" else F.col("row").getField(name).alias(name) for name in source.columns),
        F.coalesce(F.when(F.col("lines").isNotNull(), F.size("lines")), F.lit(0)).alias("n_lines"),
        F.coalesce(F.when(F.col("places").isNotNull(), F.size("places")), F.lit(0)).alias("n_removed"))


def shared_lines_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents without lines that five or more sources share."""
    return drop_shared_lines(read_table(spark, tables_dir, "documents"))
