"""Received journal files mended so that they can be uploaded again."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.config import DETAIL_POSTING_KEY, DETAILS_PER_VOUCHER, OFFSET_POSTING_KEY
from ledgerflow.functions.amounts import total_cents
from ledgerflow.operators.ranking import exclusive_prefix_sum
from ledgerflow.session import materialize

VOUCHER = ["file_name", "reference"]
COPIED = ("document_date", "document_type", "company_code", "posting_date", "reference_1", "header_text", "item_text", "currency",
          "posting_key", "account", "cost_center", "profit_center", "assignment_number", "ref_key_1", "ref_key_2", "ref_key_3", "receipt_date")


def voucher_faults(lines: DataFrame) -> DataFrame:
    """Every received voucher with its number of details and the reason why it can't be mended, if there is one."""
    is_offset, is_detail = (F.coalesce(F.col("posting_key") == key, F.lit(False)) for key in (OFFSET_POSTING_KEY, DETAIL_POSTING_KEY))
    counted = lines.groupBy(*VOUCHER).agg(
        F.count_if(is_offset).alias("offsets"), F.count_if(is_detail).alias("details"), F.count(F.lit(1)).alias("lines"),
        F.count_if(is_detail & F.col("amount").isNull()).alias("blank"), total_cents(F.sum(F.when(is_detail, F.col("amount")))).alias("total"))
    fault = (F.when(F.col("offsets") != 1, F.lit("offset_lines")).when(F.col("details") == 0, F.lit("no_details"))
             .when(F.col("lines") > F.col("offsets") + F.col("details"), F.lit("other_lines")).when(F.col("blank") > 0, F.lit("blank_amount"))
             .when(F.col("total").isNull(), F.lit("total_too_large")))
    return counted.select(*VOUCHER, "details", fault.alias("fault"))


def mended_uploads(uploads: DataFrame) -> DataFrame:
    """The received vouchers that can be mended, balanced and cut to the line limit.

    Repeated rows count once. Details keep their sheet order and are cut after every
    998; each part gets a copy of the offset line with minus the sum of its
    details. ``change`` says what was done to the whole voucher: 'split',
    'offset' (its amount was wrong or missing) or 'none'. References run from 1
    without gaps in every file.
    """
    lines = uploads.where("reference is not null").dropDuplicates(["file_name", "sheet_row"])
    good = materialize(voucher_faults(lines).where("fault is null").drop("fault"), "mendable")
    good = good.withColumn("parts", F.ceil(F.col("details") / DETAILS_PER_VOUCHER))
    good = exclusive_prefix_sum(good, ["file_name"], ["reference"], "earlier", weight=F.col("parts"))
    lines = lines.join(good, VOUCHER)

    details = exclusive_prefix_sum(lines.where(F.col("posting_key") == DETAIL_POSTING_KEY), VOUCHER, ["sheet_row"], "before")
    details = materialize(details.withColumn("part", F.expr(f"before div {DETAILS_PER_VOUCHER}")), "details")
    sums = details.groupBy(*VOUCHER, "part").agg(total_cents(-F.sum("amount")).alias("balance"))
    offsets = lines.where(F.col("posting_key") == OFFSET_POSTING_KEY).join(sums, VOUCHER)
    change = F.when(F.col("parts") > 1, "split").when(F.col("amount").eqNullSafe(F.col("balance")), "none").otherwise("offset")
    offsets = materialize(offsets.withColumn("change", change), "offsets")
    details = details.join(offsets.select(*VOUCHER, "change").distinct(), VOUCHER)

    def placed(rows: DataFrame, line_no, amount: str) -> DataFrame:
        return rows.select(
            "file_name", (F.col("earlier") + F.col("part") + 1).alias("reference"), line_no.cast("int").alias("line_no"),
            F.col("reference").alias("source_reference"), F.col("sheet_row").alias("source_row"), "change", *COPIED[:8],
            F.col(amount).alias("amount"), *COPIED[8:])
    return placed(offsets, F.lit(0), "balance").unionByName(placed(details, F.col("before") % DETAILS_PER_VOUCHER + 1, "amount"))
