"""Run a journal job from the command line.

    python -m ledgerflow engine-journal --tables /data/billing --out /data/out

The session comes from ``SparkSession.builder.getOrCreate()``, so settings
given to ``spark-submit`` (master, ``spark.checkpoint.dir``, shuffle
partitions) apply. Each job writes its tables below ``--out`` and prints
their paths.
"""

from __future__ import annotations

import argparse
import json

from pyspark.sql import SparkSession

from ledgerflow.plans import full_close, journals, received, sheets
from ledgerflow.plans.workbook_upload import upload_workbooks

JOBS = {
    "engine-journal": journals.write_engine_journal,
    "script-journal": journals.write_script_journal,
    "monthly-close": journals.write_monthly_close,
    "full-close": full_close.write_full_close,
    "workbook-journal": sheets.write_workbook_journal,
    "script-workbook-journal": sheets.write_script_workbook_journal,
    "validate-uploads": received.write_validation,
}

UPLOAD = "upload-workbooks"


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="ledgerflow", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted([*JOBS, UPLOAD]))
    parser.add_argument("--tables", required=True, help="folder holding the Parquet tables")
    parser.add_argument("--out", required=True, help="folder for the written tables")
    parser.add_argument("--workbooks", help=f"folder of billing workbooks ({UPLOAD})")
    for name, kind in (("month-label", str), ("month-end-date", str), ("company-code", int)):
        parser.add_argument(f"--{name}", type=kind, help=f"holds for every run ({UPLOAD})")
    args = parser.parse_args(argv)
    if (args.job == UPLOAD) != bool(args.workbooks):
        parser.error(f"--workbooks belongs to {UPLOAD}")
    spark = SparkSession.builder.appName(f"ledgerflow-{args.job}").getOrCreate()
    if args.job == UPLOAD:
        given = {name: getattr(args, name) for name in ("month_label", "month_end_date", "company_code")}
        given = {name: value for name, value in given.items() if value is not None}
        print(json.dumps(upload_workbooks(spark, args.workbooks, args.tables, args.out, given)))
    else:
        print(json.dumps(JOBS[args.job](spark, args.tables, args.out)))


if __name__ == "__main__":
    main()
