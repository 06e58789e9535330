"""ledgerflow: billing runs to balanced, upload-ready journal vouchers on Spark.

The package is a set of DataFrame-to-DataFrame operators (``operators``),
column expressions (``functions``), readers and writers (``sources``), whole
jobs over a folder of tables (``plans``) and a streaming job (``streaming``).
"""

__version__ = "0.1.0"
