"""Tests for the column expressions. The malformed and corrupted inputs are synthetic."""

import random
from datetime import timedelta
from decimal import ROUND_HALF_UP, Context, Decimal

import pytest
from pyspark.sql.functions import concat_ws

from tests.support import at
from tillhouse.functions import dates, documents, keys, money, parsing, text
from tillhouse.operators.frames import literal_rows


@pytest.fixture
def evaluate(spark):
    """Return a function that evaluates an expression on each input, a scalar or tuple of the given types."""

    def evaluate_expression(function, inputs, *types):
        types = types or ("string",)
        col_names = [f"value_{index}" for index in range(len(types))]
        schema = ", ".join(
            f"{name} {data_type}"
            for name, data_type in zip(col_names, types, strict=True)
        )
        df = literal_rows(
            spark,
            schema,
            [value if isinstance(value, tuple) else (value,) for value in inputs],
        )
        return dict(
            zip(
                inputs,
                df.select(function(*col_names)).toArrow().column(0).to_pylist(),
                strict=True,
            )
        )

    return evaluate_expression


TEXT_CASES = {
    text.trimmed: {
        "\t\u00a0a b\u3000\r\n": "a b",
        " ": "",
        **{unchanged: unchanged for unchanged in ("é", "a", "", "\u200ba", None)},
    },
    text.cleaned: {
        "  x ": "x",
        " nan": None,
        "none": None,
        "None": "None",
        "\t": None,
        None: None,
    },
    text.currency_or_unknown: {" eur\t": "EUR", " ": "UNKNOWN", None: "UNKNOWN"},
    text.is_verified: {
        " YES ": True,
        "t": True,
        "1": True,
        "a@b": True,
        "no": False,
        "": False,
        None: False,
    },
    parsing.parse_flag: {" TRUE": True, "False": False, "yes": None, "1": None},
    parsing.parse_quantity: {
        " -3\n": -3,
        "007": 7,
        **dict.fromkeys(["1234567890", "2.0", "+1", "\u0663", ""]),
    },
    parsing.parse_amount: {
        "\u00a0-0.125": Decimal("-0.125"),
        "999999999999.999999": Decimal("999999999999.999999"),
        **dict.fromkeys(["1e3", ".5", "1.", "1.0000001", "1,5", "NaN", None]),
    },
    parsing.parse_time: {
        "2025-03-09T02:30:00": at("2025-03-09T02:30"),
        " 2025-03-31 23:30:00-02:00 ": at("2025-04-01T01:30"),
        "2024-02-29T00:00:00Z": at("2024-02-29"),
        **dict.fromkeys(
            [
                "2025-02-29T00:00:00",
                "2025-03-01",
                "2025-03-01T24:00:00",
                "2025-03-01T10:00:00.5",
                None,
            ]
        ),
        **dict.fromkeys(
            [
                "2025-03-01T10:00:00+01:00Z",
                "2025-03-01T10:00:00+0100",
                "2025-03-01T10:00:60",
                "now",
                "",
            ]
        ),
    },
}


@pytest.mark.parametrize("function", TEXT_CASES, ids=lambda function: function.__name__)
def test_string_expressions_return_expected_values(evaluate, function):
    assert evaluate(function, TEXT_CASES[function]) == TEXT_CASES[function]


def test_parses_only_well_formed_json_objects(evaluate):
    expected = {
        ' {"a": "x\\ny", "b": []}\n': "x\ny",
        '{"a": 12}': "12",
        '{"a": 1, "a": true}': "true",
        **dict.fromkeys(
            [
                '{"A": "x"}',
                '{"a": "x"',
                '{"a": "x"} y',
                '{"a": "x"},{"a": "y"}',
                "{'a': 'x'}",
            ]
        ),
        **dict.fromkeys(
            ['[{"a": "x"}]', '{"a": "x"}]}', '{"a": "x", "b": NaN}', "null", "", None]
        ),
    }
    assert (
        evaluate(lambda col_name: documents.get_json_field(col_name, "a"), expected)
        == expected
    )


def test_half_up_and_half_even_rounding(evaluate):
    amounts = ["0.125", "-0.125", "4.945", "4.955"]
    assert list(map(float, evaluate(money.cents, amounts, money.MONEY).values())) == [
        0.13,
        -0.13,
        4.95,
        4.96,
    ]
    assert list(
        map(float, evaluate(money.cents_half_even, amounts, money.MONEY).values())
    ) == [0.12, -0.12, 4.94, 4.96]


def test_money_arithmetic_preserves_nine_decimal_places(evaluate):
    differences = {("1", "0.000000001"): Decimal("0.999999999")}
    line_amounts = {(1, "0.004999999"): 0, (3, "0.001666667"): Decimal("0.01")}
    assert evaluate(money.minus, differences, money.MONEY, money.MONEY) == differences
    assert (
        evaluate(money.line_amount, line_amounts, "bigint", money.MONEY) == line_amounts
    )


def test_rate_conversion_rounds_exactly_once(evaluate):
    rng = random.Random(1)
    context = Context(prec=80, rounding=ROUND_HALF_UP)
    pairs = [
        (Decimal("0.009999999"), Decimal("0.5")),
        (Decimal("-1.01"), Decimal("0.5")),
    ]
    for digits in range(5, 27):
        amount = rng.randint(-(10**digits), 10**digits)
        rate = rng.randint(1, 10**11)
        pairs.append((Decimal(amount).scaleb(-9), Decimal(rate).scaleb(-9)))
    expected = {
        pair: context.quantize(context.multiply(*pair), Decimal("0.01"))
        for pair in pairs
    }
    assert evaluate(money.at_rate, pairs, money.MONEY, money.MONEY) == expected


def test_date_parts_are_extracted_in_utc(evaluate):
    def format_date_parts(col_name):
        return concat_ws(
            " ",
            dates.utc_day(col_name),
            dates.utc_month(col_name),
            dates.utc_hour(col_name),
        )

    expected = {
        "2025-03-01T00:10:00Z": "2025-03-01 2025-03-01 0",
        "1969-12-31T23:59:59.5Z": "1969-12-31 1969-12-01 23",
    }
    assert evaluate(format_date_parts, expected, "timestamp") == expected


def test_lateness_threshold_is_exclusive(evaluate):
    start = "2025-03-08T12:00:00Z"
    expected = {
        ("2025-03-09T12:00:00Z", start): False,
        ("2025-03-09T12:00:00.000001Z", start): True,
    }
    actual = evaluate(
        lambda *cols: dates.is_later_than(*cols, timedelta(days=1)),
        expected,
        "timestamp",
        "timestamp",
    )
    assert actual == expected


def test_surrogate_keys_do_not_collide_on_nulls_or_separators(evaluate):
    key_parts = [
        ("a|b", "c"),
        ("a", "b|c"),
        (None, "a"),
        ("a", None),
        ("", "a"),
        ("-", "a"),
        (None, None),
    ]
    actual = evaluate(keys.surrogate_key, key_parts, "string", "string").values()
    assert len(set(actual)) == len(key_parts)
    assert None not in actual
