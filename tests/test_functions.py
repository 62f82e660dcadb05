"""Column functions on hand-worked strings."""

from __future__ import annotations

from pyspark.sql import functions as F

from bomflow.functions import (
    depth,
    extraction_time,
    extraction_time_text,
    is_valid_code,
    malformed_time_reason,
    normalize_code,
    parent_path,
    root_key,
    strip_banner,
)


def one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "c string")
    return [r[0] for r in df.select(expr(F.col("c"))).collect()]


def test_code_validity(spark):
    assert one_col(spark, ["12", "00", "AB", "a1"], is_valid_code) == [True] * 4
    invalid = ["", "1", "123", "1-", "é1", "12\n", None, " 1", "N/A"]
    assert one_col(spark, invalid, is_valid_code) == [False] * len(invalid)


def test_code_normalisation(spark):
    values = ["07", "00", "12", "AB", " 12", "12\n", "", None, "007", "0"]
    expected = ["7", "0", "12", "AB", " 12", "12\n", "", None, "7", "0"]
    assert one_col(spark, values, normalize_code) == expected


def test_banner_strip(spark):
    values = [
        "=== CONFIGURATION ===a === CONFIGURATION ===b",
        "=== configuration ===a",
        "",
        None,
    ]
    assert one_col(spark, values, strip_banner) == ["a b", "=== configuration ===a", "", None]


def test_extraction_time_parsing(spark):
    values = ["310117_235959", "010217_000000", "120717-213005", "120799_213005", "310217_100000",
              "bad", None, "010117_240000", "0101170000000", "01011a_000000", "290224_000000"]
    got = one_col(spark, values, lambda c: F.date_format(extraction_time(c), "yyyy-MM-dd HH:mm:ss"))
    assert got == ["2017-01-31 23:59:59", "2017-02-01 00:00:00", "2017-07-12 21:30:05", "2099-07-12 21:30:05",
                   None, None, None, None, "2017-01-01 00:00:00", None, "2024-02-29 00:00:00"]


def test_normalized_text_and_reasons(spark):
    values = ["120799_213005", "bad", "12345678901", "310217_100000", "01011a_000000", None]
    assert one_col(spark, values, extraction_time_text) == [
        "07/12/2099 21:30:05", None, "34/12/2056 89:01:", "02/31/2017 10:00:00", "01/01/201a 00:00:00", None,
    ]
    assert one_col(spark, values, malformed_time_reason) == [None, "length", "length", "impossible", "non_digit", "null"]


def test_path_helpers(spark):
    values = ["A/B/C", "A/B/", "A", "", "/B", "A//B", "A/B//"]
    assert one_col(spark, values, parent_path) == ["A/B", "A", None, None, "", "A/", "A"]
    assert one_col(spark, values, root_key) == ["A", "A", "A", "", "", "A", "A"]
    assert one_col(spark, values, depth) == [3, 2, 1, 1, 2, 3, 2]


def test_times_past_their_limits_are_impossible(spark):
    df = spark.createDataFrame([("010124_101060",), ("311299_235960",), ("010124_106010",), ("010124_241010",), ("010124_235959",)], "t string")
    rows = df.select(extraction_time("t"), malformed_time_reason("t")).collect()
    assert [r[0] is None for r in rows] == [True, True, True, True, False]
    assert [r[1] for r in rows] == ["impossible"] * 4 + [None]
