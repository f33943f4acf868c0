"""Column expressions on small hand-made values, including odd ones."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from balancete.functions import (
    detect_quarter,
    format_brl,
    is_valid_tax_id,
    mask_tax_id,
    parse_locale_amount,
    parse_period,
    repair_tax_id,
    strip_ws,
)
from balancete.functions.text import fold_accents, like_to_regex


def _eval(spark, values, expr, kind="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {kind}")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


TAX_IDS = [
    ("07.310.042/0001-78", True),
    ("07310042000178", True),
    ("7310042000178", True),
    ("07.310.042/0001-79", False),
    ("123", False),
    ("00000000000000", False),
    ("", False),
    (None, False),
    ("04555123000140", True),
    ("31313131000152", True),
    ("00000000000191", True),
    ("191", False),
    ("11111111111111", False),
    ("073100420001780", False),
]


def test_tax_id_validation(spark):
    got = _eval(spark, [t for t, _ in TAX_IDS], is_valid_tax_id)
    assert got == [ok for _, ok in TAX_IDS]


def test_tax_id_repair(spark):
    values = ["2731004200018", "2731004200018.0", "123456789012345", None, "", "04.555.777/0001-00"]
    got = _eval(spark, values, repair_tax_id)
    assert got == ["02731004200018", "02731004200018", "123456789012345", None, "", "04.555.777/0001-00"]


def test_repaired_short_id_passes_after_padding(spark):
    assert _eval(spark, ["191"], lambda c: is_valid_tax_id(repair_tax_id(c))) == [True]


def test_tax_id_mask(spark):
    values = ["07310042000178", "0731004200017899", "123", None, ""]
    got = _eval(spark, values, mask_tax_id)
    assert got == ["07.310.042/0001-78", "07.310.042/0001-7899", "123", "", ""]


def test_locale_amounts(spark):
    values = ["1.234,56", "-10,00", "1234.56", "abc", None, "500", "0,00", "N/D", "1,2,3", "-", "100,50"]
    got = _eval(spark, values, parse_locale_amount)
    expected = ["1234.56", "-10.00", "123456.00", "0.00", None, "500.00", "0.00", "0.00", "0.00", "0.00", "100.50"]
    assert got == [Decimal(x) if x is not None else None for x in expected]


@pytest.mark.parametrize(
    "name,quarter",
    [
        ("1T2025.zip", 1), ("3t2024.zip", 3), ("dados_2023_1_trim.zip", 1), ("2-trimestre.zip", 2),
        ("4º_2020.zip", 4), ("2nd_quarter.zip", 2), ("2023_1T.zip", 1), ("2011.zip", 0), ("20231T.zip", 0),
        ("5T2025.zip", 0), ("Q1_2025.zip", 0), ("1T_2025.zip", 0), ("2025_3_trimestre-lote000003.zip", 3),
        ("4-trim-2024.zip", 4), ("1º_trim_2018.zip", 1),
    ],
)
def test_quarter_detection(spark, name, quarter):
    assert _eval(spark, [name], detect_quarter) == [quarter]


def test_periods(spark):
    values = ["2025-07-01", "01/04/2025", "2025-1-1", "2025-07-01 00:00:00", "", None, "2025-02-30", "abc"]
    got = _eval(spark, values, parse_period)
    iso = [None if d is None else d.isoformat() for d in got]
    assert iso == ["2025-07-01", "2025-04-01", "2025-01-01", None, None, None, None, None]


def test_strip_unicode_whitespace(spark):
    values = ["\t 000123 \n", " x ", "a b", None, " ", "　y "]
    assert _eval(spark, values, strip_ws) == ["000123", "x", "a b", None, "", "y"]


def test_money_text(spark):
    got = _eval(spark, ["1234.56", "-12.5", "0", "36565730503.11"], lambda c: format_brl(c.cast("decimal(28,2)")))
    assert got == ["R$ 1.234,56", "-R$ 12,50", "R$ 0,00", "R$ 36.565.730.503,11"]


def test_accent_folding_and_like(spark):
    assert _eval(spark, ["ALFA SAÚDE", "Ação"], fold_accents) == ["alfa saude", "acao"]
    assert like_to_regex("a%b_c.") == "(?s)a.*b.c\\."
