"""Column functions on small invented inputs, including odd rows."""

import datetime as dt
import unicodedata

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sinopse import functions as fx
from sinopse.functions.text import python_name_key


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"c {dtype}")


def test_parse_decimal_loader_rules(spark):
    df = one_col(spark, ["5", "4,8", "1.5", "", None])
    got = [r[0] for r in df.select(fx.parse_decimal("c")).collect()]
    assert got == [5.0, 4.8, 1.5, None, None]


def test_parse_decimal_thousands(spark):
    df = one_col(spark, ["1.234,5"])
    assert df.select(fx.parse_decimal("c", thousands=".")).first()[0] == 1234.5
    assert df.select(fx.parse_decimal("c", strict=False)).first()[0] is None
    with pytest.raises(Exception):
        df.select(fx.parse_decimal("c")).collect()


def test_is_number(spark):
    df = one_col(spark, ["7", "12,5", "1.5", "n/d", "1.234.567,89", "12d", "3f", "0x1p3", "1e3"])
    assert [r[0] for r in df.select(fx.is_number("c")).collect()] == [True, True, True, False, False, False, False, False, True]


def test_dashboard_number_format(spark):
    df = one_col(spark, ["1.234.567,89", "12.500", "48213,07", " -7 ", "1.5", "n/d", "0.123", "", None])
    got = [r[0] for r in df.select(fx.parse_decimal("c", thousands=".", strict=False)).collect()]
    assert got == [1234567.89, 12500.0, 48213.07, -7.0, None, None, None, None, None]


def test_elapsed_time_ignores_the_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:  # clocks there went back an hour at this midnight
        df = spark.sql("SELECT timestamp_ntz'2018-02-17 22:00:00' AS a, timestamp_ntz'2018-02-18 01:00:00.5' AS b")
        assert tuple(df.select(fx.elapsed_seconds("a", "b"), fx.elapsed_seconds_exact("a", "b"), fx.elapsed_seconds("b", "a")).first()) == (10800, 10800.5, -10800)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


ACCENTED = ["São Exemplo", "Paraná", "CÓDIGO", "Região", "Ñandú", "Ça va", "Øresund", "İstanbul", "Ærø"]


def test_strip_accents_matches_nfd(spark):
    values = ACCENTED + [unicodedata.normalize("NFD", v) for v in ACCENTED]
    df = one_col(spark, values)
    got = [r[0] for r in df.select(fx.strip_accents("c")).collect()]
    want = ["".join(ch for ch in unicodedata.normalize("NFD", v) if unicodedata.category(ch) != "Mn") for v in values]
    assert got == want


@settings(max_examples=12, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from("aAeÉéçÇãõ ÔôÍíñ-'"), max_size=12), min_size=1, max_size=8))
def test_name_key_law(spark, texts):
    variants = texts + [unicodedata.normalize("NFD", t) for t in texts] + [" " + t.upper() + "  " for t in texts]
    df = one_col(spark, variants)
    keys = [r[0] for r in df.select(fx.name_key("c")).collect()]
    again = [r[0] for r in one_col(spark, keys).select(fx.name_key("c")).collect()]
    assert keys == again
    assert keys == [python_name_key(v) for v in variants]


def test_header_normalization(spark):
    df = one_col(spark, [" Código", "CÓDIGO", "sigla ", "Região", "regiao", ""])
    got = [r[0] for r in df.select(fx.normalize_header("c")).collect()]
    assert got == ["codigo", "codigo", "sigla", "regiao", "regiao", ""]


def test_format_trend(spark):
    df = one_col(spark, [-0.035714, 0.0, 0.142857, None, 0.00049], "double")
    got = [r[0] for r in df.select(fx.format_trend("c")).collect()]
    assert got == ["▼ 3,6%", "No Change", "▲ 14,3%", None, "▲ 0,0%"]


def test_split_by_sign_zero_is_rise(spark):
    df = one_col(spark, [0.0, -1.0, None], "double")
    rise, fall = fx.split_by_sign("c")
    assert [tuple(r) for r in df.select(rise, fall).collect()] == [(0.0, None), (None, -1.0), (None, None)]


@pytest.mark.parametrize("seconds", [0, 59, 3599, 3600, 86399, 86400, 90061, 3 * 86400 + 5])
def test_elapsed_text_matches_python(spark, seconds):
    df = one_col(spark, [seconds], "long")
    text = df.select(fx.format_timedelta_text("c")).first()[0]
    assert text == str(dt.timedelta(seconds=seconds))
    assert df.select(fx.format_hms("c")).first()[0] == "%d:%02d:%02d" % (seconds // 3600, seconds % 3600 // 60, seconds % 60)


def test_labels(spark):
    df = spark.createDataFrame(
        [("homens", 2020), ("mulheres", 2020), ("total", 2020), (None, None)], "seg string, ano int"
    )
    got = df.select(fx.sex_code("seg"), fx.offset_axis("seg", "ano"), fx.period_to_date("ano")).collect()
    assert [tuple(r) for r in got] == [
        ("H", 2340, dt.date(2020, 1, 1)),
        ("M", 2420, dt.date(2020, 1, 1)),
        ("A", None, dt.date(2020, 1, 1)),
        ("A", None, None),
    ]


def test_fixed_width_label_round_trip(spark):
    long_label = "X" * 60
    df = one_col(spark, ["ABC   ", "ABC", long_label])
    got = [r[0] for r in df.select(fx.fixed_width_label("c", 50)).collect()]
    assert [len(g) for g in got] == [50, 50, 50]
    assert got[0].rstrip() == "ABC" and got[1] == got[0]


def test_safe_divide(spark):
    df = spark.createDataFrame([(1.0, 0.0), (1.0, None), (3.0, 2.0)], "a double, b double")
    assert [r[0] for r in df.select(fx.safe_divide("a", "b")).collect()] == [None, None, 1.5]


def test_korean_syllables_and_letters_have_one_key(spark):
    words = ["한글", "가힣각", "각 a", "값É", "강원도"]
    pairs = [(unicodedata.normalize("NFC", w), unicodedata.normalize("NFD", w)) for w in words]
    got = spark.createDataFrame(pairs, "c string, d string").select(fx.name_key("c").alias("c"), fx.name_key("d").alias("d")).collect()
    assert [r.c for r in got] == [r.d for r in got] == [python_name_key(w) for w in words]


def test_format_measure(spark):
    rows = spark.createDataFrame([(1234.56,), (-0.5,), (None,), (0.0357,)], "v double")
    got = rows.select(fx.format_measure("v"), fx.format_measure("v", 1), fx.format_measure("v", 1, percent=True)).collect()
    assert [tuple(r) for r in got] == [("1235", "1234,6", "123456,0%"), ("-1", "-0,5", "-50,0%"), (None, None, None), ("0", "0,0", "3,6%")]
