"""A journal table whose results can be rebuilt.

Every build writes its lines to a folder of its own and then records which
keys (runs, or entities and periods) it covers. Readers see, for each key, the
lines of its latest build only. So a key rebuilt without lines has none, a
build that was stopped half-way is never seen, and no file is ever removed.
Readers open only the folders of builds that are the latest for some key. Many
small or half-replaced builds can be compacted into one.
"""

from __future__ import annotations

import os
import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BUILD = "build"
#: When a key's lines were built. Compaction copies lines, so it keeps this and changes the build.
BUILT = "built"


def _write_build(journal: DataFrame, path: str, covered: DataFrame) -> None:
    """``covered`` has the keys and ``built`` (null for now)."""
    build = f"b{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    ordered = journal.repartitionByRange("run_id", "serial").sortWithinPartitions("run_id", "serial", "line_no")
    ordered.write.parquet(os.path.join(path, "lines", f"{BUILD}={build}"))
    records = covered.withColumns({BUILD: F.lit(build), BUILT: F.coalesce(BUILT, F.lit(build))})
    records.write.mode("append").parquet(os.path.join(path, "builds"))


def write_journal(journal: DataFrame, path: str, built: DataFrame, keys: Sequence[str] = ("run_id",)) -> None:
    """Writes ``journal`` as the new result of every key in ``built``, with or without lines.

    Lines are ordered by run and serial over the whole build, so a run lies in
    few files and readers of one run skip the others.
    """
    _write_build(journal, path, built.select(*keys).distinct().withColumn(BUILT, F.lit(None).cast("string")))


def latest_builds(spark: SparkSession, path: str) -> DataFrame:
    """Each key with the build that holds its latest lines."""
    builds = spark.read.parquet(os.path.join(path, "builds"))
    keys = [c for c in builds.columns if c not in (BUILD, BUILT)]
    return builds.groupBy(*keys).agg(F.max(F.struct(BUILT, BUILD)).alias("latest")).select(*keys, "latest.*")


def read_journal(spark: SparkSession, path: str) -> DataFrame:
    """The lines of each key's latest build.

    The names of those builds (one for each job that wrote to the table since it
    was compacted) go through the driver, so that Spark opens no other folder.
    """
    latest = latest_builds(spark, path)
    keys = [c for c in latest.columns if c not in (BUILD, BUILT)]
    current = [row[BUILD] for row in latest.select(BUILD).distinct().collect()]
    lines = spark.read.parquet(os.path.join(path, "lines")).where(F.col(BUILD).isin(current))
    return lines.join(latest.drop(BUILT), [*keys, BUILD], "left_semi").drop(BUILD)


def compact_journal(spark: SparkSession, path: str) -> None:
    """Copies the current lines into one build, so that readers open one folder instead of many.

    A key that is rebuilt meanwhile keeps its newer lines. The folders of replaced
    builds stay until no reader needs them and their owner removes them.
    """
    covered = latest_builds(spark, path).drop(BUILD)
    _write_build(read_journal(spark, path), path, covered)
