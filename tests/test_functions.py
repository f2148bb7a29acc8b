"""Hand-worked cases for the column expressions (cleaning, durations, tokenising)."""

import pytest
from pyspark.sql import functions as F

from vidtally.functions import text as tx
from vidtally.functions.dates import duration_seconds, file_day, parse_utc_date, utc_date
from vidtally.functions.numbers import decimal_int, drop_counter, minutes


def one(spark, value, expr, typ="string"):
    return spark.createDataFrame([(value,)], f"v {typ}").select(expr(F.col("v")).alias("o")).first()[0]


@pytest.mark.parametrize("raw,clean", [
    ("Canción \U0001F600 ÚNICA", "Cancion  UNICA"),
    ("año pingüino è", "año pingüino è"),
    ("a日本語b", "ab"),
    ("ver https://a.b/c\nwww.d.e fin", "ver LINK LINK fin"),
    ("awwww HTTP://X http", "aLINK HTTP://X http"),
    ("http://a\xa0b", "LINK\xa0b"),
    ("a\r\nb", "a\r b"),
    ("zero‍width ⌚ ⏏ ⏩ Ⓜ keptⓁ", "zerowidth     keptⓁ"),
    (None, None),
])
def test_clean_text(spark, raw, clean):
    assert one(spark, raw, tx.clean_text) == clean
    assert one(spark, clean, tx.clean_text) == clean


@pytest.mark.parametrize("text,seconds", [
    ("PT1H2M3S", 3723), ("PT15M", 900), ("PT45S", 45), ("P0D", 0), ("junk", 0), ("", 0),
    ("PT90M", 5400), ("PT25H", 90000), ("P1DT2H", 93600), ("P1W", 0), ("PT1.5S", 0), ("pt1m", 0), (None, 0),
])
def test_duration_seconds(spark, text, seconds):
    assert one(spark, text, duration_seconds) == seconds


def test_terms_are_unicode_runs_of_two(spark):
    assert one(spark, "Año 2024: l'été, A b_c x", tx.terms) == ["año", "2024", "été", "b_c"]


def test_cloud_normalisation(spark):
    assert one(spark, "LinkedIn LINK", tx.normalize_for_cloud) == "urledin url"


def test_trim_unicode_space(spark):
    assert one(spark, "  UCabc \t", tx.trim_space) == "UCabc"


@pytest.mark.parametrize("text,value", [("123", 123), ("0", 0), ("12a", None), ("-1", None), ("1.0", None),
                                        ("", None), ("99999999999999999999", None)])
def test_decimal_int(spark, text, value):
    assert one(spark, text, decimal_int) == value


@pytest.mark.parametrize("text,value", [("123", 123), ("123.0", 123), ("123.5", None), (".0", None), (None, None)])
def test_drop_counter(spark, text, value):
    assert one(spark, text, drop_counter) == value


def test_minutes_rounding(spark):
    assert one(spark, 3723, minutes, "long") == 62.05
    assert one(spark, 1, minutes, "long") == 0.0167


def test_dates_are_utc(spark):
    import datetime as dt

    assert one(spark, "2024-06-02T23:39:27.123Z", parse_utc_date) == dt.date(2024, 6, 2)
    assert one(spark, "2024-06-02T23:39:27Z", parse_utc_date) == dt.date(2024, 6, 2)
    assert one(spark, "Extraction_2025-02-05 (1).xlsx", file_day) == dt.date(2025, 2, 5)
    ts = spark.createDataFrame([(dt.datetime(2025, 3, 1, 23, 30),)], "t timestamp")
    assert ts.select(utc_date(F.col("t"))).first()[0] == dt.date(2025, 3, 1)
