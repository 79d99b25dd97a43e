"""Tests for column expressions: date handling, field parsing and deterministic sampling by key."""

import datetime

import pytest
from pyspark.sql import functions as F

from cartlens.functions.days import format_day, parse_day, with_valid_day
from cartlens.functions.fields import as_day, as_number
from cartlens.functions.sampling import random_fold, random_split, uniform
from tests.support import make_df, collect_sorted_rows


def test_valid_days_match_non_leap_year(spark):
    df = spark.range(10_000).select(F.format_string("%04d", "id").alias("time_stamp"))
    dates = [parse_day("0101") + datetime.timedelta(days=n) for n in range(365)]
    actual = with_valid_day(df).select("time_stamp", "day", format_day("day"))
    assert collect_sorted_rows(actual) == [
        (f"{day:%m%d}", day, f"{day:%m%d}") for day in dates
    ]


@pytest.mark.parametrize("zone", ["Pacific/Kiritimati", "America/Santiago"])
def test_days_do_not_depend_on_session_time_zone(spark, zone):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", zone)
    df = session.range(1300).select(F.format_string("%04d", "id").alias("time_stamp"))
    assert (
        with_valid_day(df).filter(format_day("day") == F.col("time_stamp")).count()
        == 365
    )


@pytest.mark.parametrize("text", ["", "618", "0229", "1131", "11-11", "1111\n"])
def test_parse_day_rejects_invalid_input(text):
    with pytest.raises(ValueError, match="MMdd"):
        parse_day(text)


def test_as_number_accepts_only_unsigned_integers_in_range(spark):
    # These invalid values are synthetic.
    invalid = ["", "-7", "+7", "7.", "7.00", "7.5", "7e3", "７", "7\n", "2147483648"]
    expected = {"7": 7, "007": 7, "7.0": 7, "2147483647": 2**31 - 1} | dict.fromkeys(
        invalid
    )
    df = make_df(spark, "text string", zip(expected))
    assert (
        dict(df.select("text", as_number(F.col("text"), "int")).collect()) == expected
    )


def test_as_day_restores_leading_zero(spark):
    expected = {
        "512": "0512",
        "0512": "0512",
        "12": None,
        "229": None,
        "11110": None,
        "": None,
    }
    df = make_df(spark, "text string", zip(expected))
    assert dict(df.select("text", as_day(F.col("text"))).collect()) == expected


def test_split_depends_only_on_seed_and_key(spark):
    def get_train_ids(df, seed=42):
        return set(
            collect_sorted_rows(df.filter(random_split(["id"], seed=seed) == "train"))
        )

    train_ids = get_train_ids(spark.range(10_000).repartition(2))
    assert len(train_ids) == pytest.approx(7000, abs=200)
    assert train_ids == get_train_ids(spark.range(10_000).repartition(5))
    assert train_ids <= get_train_ids(spark.range(20_000))
    assert len(train_ids & get_train_ids(spark.range(10_000), seed=1)) == pytest.approx(
        4900, abs=200
    )


def test_uniform_treats_null_as_distinct_key_value(spark):
    keys = make_df(
        spark, "a long, b long", [(5, None), (None, 5), (5, 0), (0, 5), (None, None)]
    )
    assert (
        keys.select(uniform(["a", "b"]).alias("draw")).dropna().distinct().count() == 5
    )


def test_fold_sizes_are_balanced(spark):
    sizes = dict(spark.range(9000).groupBy(random_fold(["id"], 3)).count().collect())
    assert sizes == pytest.approx({0: 3000, 1: 3000, 2: 3000}, abs=150)
