"""Scalar rules checked against plain Python statements of the same rules."""

import math
import random
import re
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from ledgerflow.config import MISSING_TOKENS, NUMBER_PATTERN, WHITESPACE
from ledgerflow.functions import (
    clean_text,
    coerce_amount,
    is_parsable_amount,
    normalize_missing,
    round_binary_cents,
    round_half_up_cents,
    strip_text,
)


def py_clean(value):
    text = "" if value is None or value in MISSING_TOKENS else value
    return text.strip()


def py_amount(clean):
    if re.fullmatch(NUMBER_PATTERN, clean) is None:
        return 0.0
    value = float(clean)
    return value if math.isfinite(value) else 0.0


TEXTS = [
    None, "", "nan", " nan ", "NAN", "#N/A", "None", "NULL", "null", "-nan", "<NA>",
    " Billable ", "Billable\t", " Billed　", "​Billed", "in ner", "\x1c x \x1f", "\x85v\x85",
    "12", "-3.5", ".5", "7.", "1.2e3", " 15.5 ", "1,250.00", "(120.50)", "inf", "1e999", "0x1p3", "1d", "₹450",
    "tbd", "+4", "-0", "2.675", "0.125", "1.005", "0.009", "1E-2", "Infinity", "NaN", "١٢",
]


def test_clean_text_and_amounts_match_python(spark):
    df = spark.createDataFrame([(t,) for t in TEXTS], "t string")
    out = df.select(
        "t", normalize_missing("t").alias("n"), strip_text("t").alias("s"), clean_text("t").alias("c"),
        coerce_amount(clean_text("t")).alias("a"), is_parsable_amount(clean_text("t")).alias("p"),
    ).collect()
    for r in out:
        assert r.n == ("" if r.t is None or r.t in MISSING_TOKENS else r.t)
        if r.t is not None:
            assert r.s == r.t.strip()
        assert r.c == py_clean(r.t)
        assert r.a == py_amount(py_clean(r.t)), r.t
        assert r.p == (re.fullmatch(NUMBER_PATTERN, py_clean(r.t)) is not None and
                       math.isfinite(float(py_clean(r.t)))), r.t


def test_whitespace_set_is_pythons():
    python_ws = {chr(c) for c in range(0x110000) if chr(c).isspace()}
    assert set(WHITESPACE) == python_ws
    assert len(WHITESPACE) == 29


def test_rounding_rules_match_python(spark):
    rng = random.Random(7)
    values = [2.675, 0.125, 0.375, 1.005, 0.009, 0.01, 0.0, 50.0, 0.005, 1234567.895, 99999.995, 0.015]
    values += [round(rng.uniform(0, 10 ** rng.randint(0, 8)), rng.randint(0, 4)) for _ in range(3000)]
    values += [rng.uniform(0, 1000) for _ in range(1000)]
    values += [-v for v in values[:200]]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    out = df.select("x", round_half_up_cents("x").alias("hu"), round_binary_cents("x").alias("bin")).collect()
    for r in out:
        half_up = -Decimal(repr(abs(r.x))).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        binary = -Decimal(repr(round(abs(r.x), 2))).quantize(Decimal("0.01"))
        assert r.hu == half_up, r.x
        assert r.bin == binary, r.x
        assert str(r.hu) != "-0.00" and str(r.bin) != "-0.00"


def test_example_values(spark):
    df = spark.createDataFrame([(2.675,), (0.125,), (1.005,), (-50.0,), (0.375,), (0.009,)], "x double")
    got = [(r.hu, r.bin) for r in df.select(round_half_up_cents("x").alias("hu"),
                                             round_binary_cents("x").alias("bin")).collect()]
    assert [(str(a), str(b)) for a, b in got] == [
        ("-2.68", "-2.67"), ("-0.13", "-0.12"), ("-1.01", "-1.00"), ("-50.00", "-50.00"),
        ("-0.38", "-0.38"), ("-0.01", "-0.01"),
    ]


def test_normalize_is_idempotent(spark):
    df = spark.createDataFrame([(t,) for t in TEXTS], "t string")
    once = df.select(normalize_missing("t").alias("t"))
    twice = once.select(normalize_missing("t").alias("t"))
    assert sorted(r.t for r in once.collect()) == sorted(r.t for r in twice.collect())
    assert once.where(F.col("t").isNull()).count() == 0
