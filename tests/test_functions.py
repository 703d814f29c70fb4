"""Scalar cleaning functions on hand-made edge cases."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from marketyard.functions import (
    card_digits,
    flag_strict,
    flag_truthy,
    int_from_digits,
    null_if_missing,
    parse_percent,
    parse_timestamp,
    to_money,
)


def _one_col(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


def test_quantities_keep_ascii_digits(spark):
    got = _one_col(spark, ["6pcs", "12 pieces", "-1.5 kg", "none", None, " 3 pcs ", "１２pcs", "99999999999"], int_from_digits)
    assert got == [6, 12, 15, None, None, 3, None, None]


def test_percentages(spark):
    got = _one_col(spark, ["10%%", "5pct", "2.5 percent", "-5%", "1.2.3", "free", "10 %", "1000%", ".", None], parse_percent)
    assert got == [10.0, 5.0, 2.5, 5.0, None, None, 10.0, 1000.0, None, None]


def test_timestamps_per_row_layouts(spark):
    got = _one_col(
        spark,
        ["2021-03-04", "03/04/2021", "2021-02-30", "13days", " 2021-03-04 05:06:07 ", "2021-03-04T05:06:07",
         "31/12/2023", "2021-02-30 10:00:00", "", None, "2021-03-04 24:00:00"],
        parse_timestamp,
    )
    midnight = dt.datetime(2021, 3, 4)
    assert got == [midnight, midnight, None, None, dt.datetime(2021, 3, 4, 5, 6, 7), dt.datetime(2021, 3, 4, 5, 6, 7),
                   None, None, None, None, None]


def test_flags(spark):
    text = ["1", "0", None, "false", "0", " TRUE ", "yes", "Y", "0.0", "2", "maybe", ""]
    assert _one_col(spark, text, flag_strict) == [True, False, False, False, False, True, True, True, False, False, False, False]
    assert _one_col(spark, text, flag_truthy) == [True, True, False, True, True, True, True, True, True, True, True, False]


def test_money_rounds_half_up_on_shortest_text(spark):
    got = _one_col(spark, [1.005, 2.5, float("nan"), None, 123456789.0], to_money, "double")
    assert got == [Decimal("1.01"), Decimal("2.50"), None, None, None]


def test_missing_markers(spark):
    got = _one_col(spark, ["", " n/a ", "NaT", "null", "None", "NA", "  x ", "Nan"], null_if_missing)
    assert got == [None, None, None, None, None, None, "  x ", None]


def test_card_digits(spark):
    assert _one_col(spark, ["4111 1111-1111", "", None, "--"], card_digits) == ["411111111111", None, None, None]
