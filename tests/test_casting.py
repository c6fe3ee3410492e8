"""Safe casts: exactly decimal text parses; everything else becomes NULL without failing."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from fieldsheet.functions.casting import parse_double, parse_float, parse_int
from fieldsheet.functions.recode import recode_zero


def _one_column(spark, values):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")


def test_int_truncates_toward_zero_and_nulls_junk(spark):
    values = ["22", "0.75", "-1.9", " 7 ", "NA", "", "NaN", "3000000000", None, "unknown", "19.75", "1d", "0x10", "+.5e1"]
    got = [r[0] for r in _one_column(spark, values).orderBy("i").select(parse_int("v")).collect()]
    assert got == [22, 0, -1, 7, None, None, None, None, None, None, 19, None, None, 5]


def test_double_accepts_decimal_text_and_special_words(spark):
    values = [" 41.5 ", "4.15e1", "41,5", "n/a", "?", "-1", "NaN", "infinity", "-Infinity", "inf", "1d", "", "\t5", None]
    got = [r[0] for r in _one_column(spark, values).orderBy("i").select(parse_double("v")).collect()]
    assert got[:2] == [41.5, 41.5]
    assert got[2:5] == [None, None, None]
    assert got[5] == -1.0
    assert math.isnan(got[6]) and got[7] == math.inf and got[8] == -math.inf
    assert got[9:] == [None] * 5


def test_text_that_ends_in_a_line_break_is_no_number(spark):
    df = _one_column(spark, ["22\n", "22\r", "NaN\n", "22"]).orderBy("i")
    got = df.select(parse_int("v"), parse_double("v"), parse_float("v")).collect()
    assert [tuple(r) for r in got] == [(None,) * 3] * 3 + [(22, 22.0, 22.0)]


def test_float_rounds_the_double_to_32_bits(spark):
    df = _one_column(spark, ["181.0", "181", "4.15e1", "43.922", "9999", "0"]).orderBy("i")
    out = df.select(parse_float("v").alias("f"))
    assert out.schema["f"].dataType.typeName() == "float"
    got = [r[0] for r in out.collect()]
    assert got[:3] == [181.0, 181.0, 41.5]
    assert got[3] == 43.922000885009766
    assert got[4:] == [9999.0, 0.0]


def test_recode_zero_sends_null_and_junk_to_the_other_label(spark):
    df = _one_column(spark, ["0", "1", " 1", "", None, "0.5", "x"]).orderBy("i")
    got = [r[0] for r in df.select(recode_zero(F.col("v"), "died", "survived")).collect()]
    assert got == ["died", "survived", "survived", "survived", "survived", "died", "survived"]


def test_equality_and_bound_filter_uses_exact_text_and_safe_ints(spark):
    from fieldsheet.operators.filters import count_equals_and_less_than, filter_equals_and_less_than

    # Made-up manifest rows: padded codes, fractional and junk ages.
    rows = [("1", "19.75"), (" 1", "3"), ("1", "20"), ("0", "x"), ("0", "-2"), (None, "1"), ("1", None), ("", "5")]
    df = spark.createDataFrame(rows, "survived string, age string")
    assert filter_equals_and_less_than(df, "survived", "1", "age", 20).count() == 1
    got = {r["code"]: r["n"] for r in count_equals_and_less_than(df, "survived", ["1", "0", "1"], "age", 20).collect()}
    assert got == {"1": 1, "0": 1}
