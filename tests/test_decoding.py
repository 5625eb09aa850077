"""Decoding wire text into typed values, one rule at a time."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cinelytics.functions import (
    age_if_living,
    boolean_to_flag,
    clean_null_marker,
    flag_to_boolean,
    join_list,
    parse_int,
    parse_rating,
    register_sql_functions,
    split_list,
)

M = "\\N"


def _apply(spark, fn, values, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


def test_split_list(spark):
    values = ["News,Film-Noir", M, "", None, "[a,b]", "a,,b,", " Drama", "Comedy,Comedy", "a\\Nb", "[restored cut]"]
    assert _apply(spark, split_list, values) == [
        ["News", "Film-Noir"],
        [],
        [],
        [],
        ["a", "b"],
        ["a", "b"],
        [" Drama"],
        ["Comedy", "Comedy"],
        ["ab"],
        ["restored cut"],
    ]


def test_clean_null_marker(spark):
    assert _apply(spark, clean_null_marker, [M, "", None, "a\\Nb", "NL", f"{M}{M}"]) == [None, None, None, "ab", "NL", None]


def test_parse_int(spark):
    values = [M, "", None, "19x5", "1h30", "40000", "+5", "-3", " 5", "99999999999", "2147483647", "007"]
    assert _apply(spark, parse_int, values) == [None, None, None, None, None, 40000, 5, -3, None, None, 2147483647, 7]


def test_parse_rating(spark):
    values = ["7.6", "10.0", "7", "7.65", "", M, "abc", "100.0", None, "-1.0", "7."]
    got = _apply(spark, parse_rating, values)
    assert got == [Decimal("7.6"), Decimal("10.0"), Decimal("7.0"), None, None, None, None, None, None, None, None]


def test_flags_round_trip(spark):
    assert _apply(spark, flag_to_boolean, ["0", "1", "2", None, M, "x", "-1"]) == [False, True, True, None, None, None, False]
    assert _apply(spark, boolean_to_flag, [True, False, None], "boolean") == [1, 0, None]


def test_join_list_inverts_split(spark):
    lists = [["a", "b"], [], ["x y"]]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lists)], "i int, v array<string>")
    text = [r[0] for r in df.orderBy("i").select(join_list("v")).collect()]
    assert text == ["a,b", "", "x y"]
    assert _apply(spark, split_list, text) == lists


@pytest.mark.parametrize("birth,death,age", [(1961, None, 63), (1900, None, 124), (1930, 2000, None), (None, 2000, None), (None, None, None)])
def test_age_if_living(spark, birth, death, age):
    df = spark.createDataFrame([(birth, death)], "b int, d int")
    assert df.select(age_if_living("b", "d", 2024)).first()[0] == age
    register_sql_functions(spark)
    df.createOrReplaceTempView("ages_under_test")
    assert spark.sql("SELECT age_if_living(b, d, 2024) FROM ages_under_test").first()[0] == age
