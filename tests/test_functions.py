import math
import random
import re
from datetime import date
from decimal import Decimal

from pyspark.sql import functions as F

from erario.functions import amounts, codes, dates, keys, money
from erario.functions.text import WHITE_SPACE
from tests.support.compare import values
from tests.support.tables import make_df


def evaluate(spark, inputs, *functions, kind="string"):
    """Map each input to its column function result, or to a tuple of results if several functions are given."""
    df = make_df(spark, [(value,) for value in inputs], f"value {kind}")
    results = df.select(
        "value", *(function(F.col("value")) for function in functions)
    ).collect()
    return {row[0]: tuple(row[1:]) if len(functions) > 1 else row[1] for row in results}


def test_parses_all_supported_amount_formats(spark):
    expected = {
        **dict.fromkeys(["(50)", "50-", "−50", "( 50 )", "50 −", "$-50"], -50.0),
        "$ 2,000": 2000.0,
        "($1,000.50)": -1000.5,
        "\t3 000 ": 3000.0,
        "+1E3": 1000.0,
        "5.": 5.0,
        ".75": 0.75,
        "1.234,56": 1.23456,
        **dict.fromkeys(
            [
                None,
                "",
                "NaN",
                "-",
                "$(50)",
                "(-50)",
                "12%",
                "1d",
                "inf",
                "1_000",
                "0x1p3",
            ]
        ),
        **dict.fromkeys(["１２", "1e999", "9" * 400, "1\t2", "5\n6"]),
    }
    assert evaluate(spark, expected, amounts.parse_amount) == expected


def test_normalizes_negative_zero(spark):
    parsed = evaluate(spark, ["-0", "(0.00)", "0-"], amounts.parse_amount)
    assert {math.copysign(1, amount) for amount in parsed.values()} == {1}


def reference_parse_amount(cell):
    text = cell.strip(WHITE_SPACE).replace("−", "-")
    if text.lower() in ("", "nan"):
        return None, None
    if negative_match := re.fullmatch(r"\((.*)\)|([^-].*)-", text, re.S):
        text = "-" + negative_match[negative_match.lastindex].strip(WHITE_SPACE)
    cleaned = re.sub("[   $,]", "", text).strip(WHITE_SPACE)
    is_number = re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", cleaned, re.A)
    return text, float(cleaned) if is_number and math.isfinite(float(cleaned)) else None


def test_amount_parsing_matches_reference_implementation(spark):
    rng = random.Random(1)
    alphabet = "01159999..,,$  ()--+eEn\t\n    −"
    cells = {"".join(rng.choices(alphabet, k=rng.randint(0, 7))) for _ in range(40_000)}
    cells |= {
        f"{rng.choice(' \t$')}({cell}){rng.choice(' \n,')}"
        for cell in sorted(cells)[::3]
    }
    actual = evaluate(spark, cells, amounts.normalize_signs, amounts.parse_amount)
    assert {
        cell: result
        for cell, result in actual.items()
        if result != reference_parse_amount(cell)
    } == {}
    assert sum(amount is not None for _, amount in actual.values()) > 2_000


def test_extracts_balance_concepts_and_sublabels(spark):
    expected = {
        "A1. Texto": ("A1", "Texto"),
        "A3.1 Neto": ("A3", "1 Neto"),
        "G2.  uno  \ndos": ("G2", "uno  "),
        "B1.": ("B1", ""),
        **{label: (None, label) for label in ("D1. x", " A1. x", "a1. x", "B3. x")},
    }
    assert evaluate(spark, expected, codes.concept, codes.sublabel) == expected


def test_extracts_item_codes_and_outline_keys(spark):
    expected = {
        "  b01) x": ("B01", None, "b01"),
        "A1) x": ("A1", None, None),
        "I. Total": (None, "I.", None),
        **dict.fromkeys(["II. x", "a1. x", "ñ1) x", ""], (None, None, None)),
    }
    assert (
        evaluate(spark, expected, codes.item_code, codes.heading_key, codes.detail_key)
        == expected
    )


def test_parses_dates_and_quarters_from_titles(spark):
    expected = {
        "al 31 de marzo de 2023": (date(2023, 3, 31), "2023_Q1"),
        "1 de Octubre 2023": (date(2023, 10, 1), "2023_Q4"),
        "31 de junio de 2023": (None, "2023_Q2"),
        "5 de foo de 2023 al 6 de mayo de 2023": (None, "unknown"),
        "31  de marzo de 2023": (None, "unknown"),
    }
    actual = evaluate(
        spark,
        expected,
        lambda text: dates.parse_date_phrase(dates.extract_date_phrase(text)),
        lambda text: dates.parse_quarter(dates.extract_date_phrase(text)),
    )
    assert actual == expected


def test_parses_closing_dates(spark):
    expected = {
        "AL 30 DE  JUNIO DE 2023": date(2023, 6, 30),
        "anual 5 de año de 2023": date(2023, 12, 5),
        **dict.fromkeys(
            [
                "al 31 de diciembre del 2023",
                "al 30 de febrero de 2024",
                "al 1 de mayo de 0000",
            ]
        ),
    }
    assert (
        evaluate(
            spark,
            expected,
            lambda text: dates.parse_closing_date(dates.extract_closing_phrase(text)),
        )
        == expected
    )


def test_iso_date_parsing_is_strict(spark):
    expected = {
        "2024-02-29": date(2024, 2, 29),
        **dict.fromkeys(["2023-02-29", "2024-2-9", "2024-12-31\n", ""]),
    }
    assert evaluate(spark, expected, dates.iso_date) == expected


def test_money_rounds_shortest_decimal_repr_half_away_from_zero(spark):
    expected = {
        1.005: (Decimal("1.01"), 0),
        -2.675: (Decimal("-2.68"), 0),
        math.inf: (None, 0),
        -1e28: (0, -1e28),
    }
    getters = (
        lambda amount: money.Money.of(amount).cents,
        lambda amount: money.Money.of(amount).excess,
    )
    assert evaluate(spark, expected, *getters, kind="double") == expected


def test_surrogate_keys_distinguish_field_boundaries_and_null_positions(spark):
    df = make_df(
        spark,
        [("ab", "c"), ("a", "bc"), ("a:1", ""), (None, "a"), ("a", None)],
        "a string, b string",
    )
    distinct_keys = {
        key for (key,) in values(df.select(keys.surrogate_key(F.col("a"), F.col("b"))))
    }
    assert len(distinct_keys) == 5
    assert all(re.fullmatch(r"[A-Za-z0-9_-]{43}", key) for key in distinct_keys)
