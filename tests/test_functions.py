"""Hand-worked cases for validity, matching and recoding rules."""

import datetime as dt

from pyspark.sql import functions as F

from carelens.functions import (
    contains_any_ci,
    contains_flag,
    decode_codes,
    like_any_ci,
    not_empty_string,
    not_ended,
    relabel_containing,
    replace_exact,
    usable_text,
    valid_through,
)
from carelens.settings import Settings

AS_OF = dt.date(2024, 6, 1)


def _one_col(spark, values, typ="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {typ}")


def test_not_ended_and_valid_through(spark):
    ends = [None, AS_OF - dt.timedelta(days=1), AS_OF, AS_OF + dt.timedelta(days=1)]
    df = _one_col(spark, ends, "date")
    as_of = F.lit(AS_OF)
    got = df.select(not_ended("v", as_of).alias("a"), valid_through("v", as_of).alias("b")).collect()
    assert [r.a for r in got] == [True, False, False, True]
    assert [bool(r.b) for r in got] == [False, False, True, True]


def test_like_and_contains_ignore_case_and_drop_null(spark):
    df = _one_col(spark, ["Huur", "Verhuur", "Hur", None, "HUUR flat"])
    got = df.select(like_any_ci("v", ["%Huur%"]).alias("l"), contains_any_ci("v", ["huur"]).alias("c")).collect()
    assert [r.l for r in got] == [True, True, False, False, True]
    assert [r.c for r in got] == [True, True, False, False, True]


def test_exclusion_keeps_null_and_empty_string_rule(spark):
    df = _one_col(spark, ["", " ", None, "a@example.org"])
    assert [r[0] for r in df.select(not_empty_string("v")).collect()] == [False, True, True, True]
    assert [r[0] for r in df.select(usable_text("v")).collect()] == [False, False, False, True]
    funding = _one_col(spark, ["Niet declarabel", "Niet declarabel B", None])
    kept = funding.filter(F.col("v").isNull() | ~F.col("v").isin(list(Settings().excluded_funding)))
    assert sorted(kept.collect(), key=repr) == sorted([(None,), ("Niet declarabel B",)], key=repr)


def test_relabel_rules_apply_in_order_case_sensitive(spark):
    df = _one_col(spark, ["xax", "XAX", None])
    got = df.select(relabel_containing("v", [("a", "b"), ("b", "c")])).collect()
    assert [r[0] for r in got] == ["c", "XAX", None]
    labels = Settings().funding_labels
    df2 = _one_col(spark, ["AWBZ extramuraal 2014", "zorgverzekeringswet", "Zorgverzekeringswet 2019", "Jeugdwet"])
    assert [r[0] for r in df2.select(relabel_containing("v", labels)).collect()] == [
        "WLZ", "zorgverzekeringswet", "ZVW", "Jeugdwet",
    ]


def test_replace_exact_never_matches_null(spark):
    df = _one_col(spark, ["V", "v", " V", None])
    assert [r[0] for r in df.select(replace_exact("v", "V", "F")).collect()] == ["F", "v", " V", None]


def test_decode_codes_passes_unknown_as_text(spark):
    df = _one_col(spark, [0, 3, 4, None], "int")
    got = [r[0] for r in df.select(decode_codes("v", Settings().discussion_labels)).collect()]
    assert got == ["Is besproken en akkoord", "niet akkoord", "4", None]


def test_signed_flag_is_case_sensitive_substring(spark):
    df = _one_col(spark, ["a_getekend", "a_ongetekend", "Getekend", None])
    assert [r[0] for r in df.select(contains_flag("v", "getekend")).collect()] == [True, True, False, None]
