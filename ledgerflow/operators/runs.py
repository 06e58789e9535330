"""Billing runs: resolved settings, submission order and the run chosen per period."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.config import EXPORT_PREFIX, EXPORT_SUFFIX, HEADER_TEXT_PREFIX, RunDefaults

SETTINGS: tuple[tuple[str, str], ...] = (
    ("profile", "string"), ("month_label", "string"), ("month_end_date", "string"),
    ("company_code", "int"), ("currency", "string"), ("doc_type", "string"),
    ("cost_center", "string"), ("profit_center", "string"),
)


def resolved_settings(runs: DataFrame, defaults: RunDefaults = RunDefaults()) -> DataFrame:
    """One row per run with every unset setting replaced by its default."""
    cols = [
        F.coalesce(F.col(name).cast(kind), F.lit(getattr(defaults, name)).cast(kind)).alias(name)
        for name, kind in SETTINGS
    ]
    out = runs.select("run_id", *cols)
    return out.withColumn("header_text", F.concat(F.lit(HEADER_TEXT_PREFIX), F.col("month_label")))


def settings_for(run_ids: DataFrame, runs: DataFrame, overrides: Mapping[str, object] | None = None) -> DataFrame:
    """Resolved settings of the given runs, those that ``runs`` lacks included; ``overrides`` hold for all."""
    known = run_ids.select("run_id").distinct().join(runs.dropDuplicates(["run_id"]), "run_id", "left")
    return resolved_settings(known.withColumns({name: F.lit(value) for name, value in (overrides or {}).items()}))


def export_file_name(month_label: Column) -> Column:
    """Upload file name of a month label: apostrophes dropped, spaces to '_'."""
    cleaned = F.replace(F.replace(month_label, F.lit("'"), F.lit("")), F.lit(" "), F.lit("_"))
    return F.concat(F.lit(EXPORT_PREFIX), cleaned, F.lit(EXPORT_SUFFIX))


def table_runs(runs: DataFrame) -> DataFrame:
    return runs.where(F.col("source_kind") == F.lit("table"))


def latest_runs(runs: DataFrame) -> DataFrame:
    """Per (entity, period), the run with the highest version.

    Runs of one (entity, period) are few, so a window per key is cheap; ties
    on version fall to the later arrival, then the larger run id.
    """
    w = Window.partitionBy("entity", "period").orderBy(
        F.col("version").desc(), F.col("received_at").desc(), F.col("run_id").desc()
    )
    return runs.withColumn("_pick", F.row_number().over(w)).where(F.col("_pick") == 1).drop("_pick")


def utc_instant(df: DataFrame, name: str) -> Column:
    """A timestamp column as an instant, reading wall-clock values as UTC."""
    if isinstance(df.schema[name].dataType, T.TimestampNTZType):
        return F.from_utc_timestamp(F.col(name).cast("timestamp"), F.current_timezone())
    return F.col(name)


def run_registry(runs: DataFrame) -> DataFrame:
    """Every run with its lateness in whole days and whether it is superseded."""
    runs = runs.withColumn("received_at", utc_instant(runs, "received_at"))
    day_after = F.add_months(F.to_date(F.concat(F.col("period"), F.lit("-01"))), 1)
    micros_per_day = 86_400_000_000
    late = F.unix_micros("received_at") - F.unix_date(day_after).cast("long") * F.lit(micros_per_day)
    top = Window.partitionBy("entity", "period")
    return runs.select(
        "run_id", "entity", "period", "version", "received_at",
        F.floor(late / F.lit(micros_per_day)).cast("int").alias("days_late"),
        (F.max("version").over(top) > F.col("version")).alias("superseded"),
    )
