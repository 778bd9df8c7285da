"""Tests for the parsing, date, money and CSV text functions. All malformed values are synthetic."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.support import make_df, settings
from tillstar.functions import csv_text, dates, money, parsing, text


def evaluate_expression(spark, expression, texts):
    df = make_df(spark, "text string", [(value,) for value in texts]).repartition(1)
    return dict(df.select("text", expression).collect())


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def any_mode(request, spark):
    with settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield spark


def test_dates_are_parsed_strictly(any_mode):
    valid_dates = [
        "2024-02-29",
        " 2024-02-29 ",
        "2024-02-29 23:59:59",
        "2024-02-29T00:00:00 ",
    ]
    invalid_dates = [
        "2023-02-29",
        "2024",
        "2024-2-29",
        "2024/02/29",
        "29/02/2024",
        "",
        None,
    ]
    invalid_dates += [
        "2024-02-29 24:00:00",
        "2024-02-29T",
        "\t2024-02-29",
        "2024-02-29\n",
    ]
    invalid_dates += ["0000-01-01", "2024-02-29 10:00"]
    expected = dict.fromkeys(valid_dates, date(2024, 2, 29)) | dict.fromkeys(
        invalid_dates
    )
    assert (
        evaluate_expression(any_mode, parsing.parse_date("text"), expected) == expected
    )


def test_custom_date_formats_match_exactly_without_rollover(any_mode):
    expected = {"05/03/2024": date(2024, 3, 5), "2024-03-06": date(2024, 3, 6)}
    expected |= {"20240307": date(2024, 3, 7), "10/10/1582": date(1582, 10, 10)}
    expected |= dict.fromkeys(
        ["31/02/2024", "5/3/2024", "05/03/24", "05/03/2024 x", "29/02/1500"]
    )
    parsed = parsing.parse_date("text", ["dd/MM/yyyy", "yyyyMMdd"])
    assert evaluate_expression(any_mode, parsed, expected) == expected


def test_parse_int_accepts_only_signed_32_bit_integers(any_mode):
    expected = {"003": 3, " +2 ": 2, "-2147483648": -(2**31), "0" * 30 + "7": 7}
    expected |= dict.fromkeys(
        ["2.0", "2147483648", "1e2", "\t1", "", "-", "1 2", "٣", None]
    )
    assert (
        evaluate_expression(any_mode, parsing.parse_int("text"), expected) == expected
    )


def test_parse_money_accepts_decimal_commas_and_rounds_half_away_from_zero(any_mode):
    amounts = {
        "12,50": "12.50",
        "1.005": "1.01",
        "1,234": "1.23",
        " .5 ": "0.50",
        "5.": "5",
    }
    amounts |= {
        "-0.005": "-0.01",
        "-0.004": "0",
        "0." + "9" * 60: "1",
        "0" * 50 + "1": "1",
    }
    expected = {raw_value: Decimal(amount) for raw_value, amount in amounts.items()}
    expected |= dict.fromkeys(
        ["1.234,56", "abc", "1e3", ".", "9999999999999999.995", "", None]
    )
    assert (
        evaluate_expression(any_mode, parsing.parse_money("text"), expected) == expected
    )


def test_vat_amount_returns_only_tax_rounded_to_cents(spark):
    vat = money.vat_amount(parsing.parse_money("text"))
    expected = {
        "0.50": Decimal("0.11"),
        "1246.50": Decimal("261.77"),
        "0.02": Decimal(0),
    }
    assert evaluate_expression(spark, vat, expected) == expected


def test_only_spaces_are_trimmed(spark):
    expected = {
        " añil ": "AÑIL",
        "\tc1\xa0": "\tC1\xa0",
        "straße": "STRASSE",
        None: None,
    }
    assert evaluate_expression(spark, text.upper_trimmed("text"), expected) == expected
    expected_non_blank = {"a": True, "\t": True, "  ": False, "": False, None: False}
    assert (
        evaluate_expression(spark, text.all_non_blank("text"), expected_non_blank)
        == expected_non_blank
    )


def test_templates_render_nulls_as_text(spark):
    expected = {" a ": "code=[ a ]", None: "code=[NULL]"}
    assert (
        evaluate_expression(spark, text.render_template("code=[{text}]"), expected)
        == expected
    )


def test_natural_sort_compares_numbers_by_value(spark):
    names = ["file=-10/a", "file=-2/a", "file=2/a", "file=10/a", "part-2", "part-10"]
    df = make_df(spark, "name string", [(name,) for name in sorted(names)])
    assert [
        row.name for row in df.orderBy(text.natural_sort_key("name")).collect()
    ] == names


def test_working_days_match_brute_force_count(spark):
    base_dates = [date(1969, 12, 25), date(2024, 2, 26)]
    start_dates = [
        base_date + timedelta(offset) for base_date in base_dates for offset in range(7)
    ]
    date_ranges = [
        (start, start + timedelta(days)) for start in start_dates for days in range(16)
    ]
    df = make_df(spark, "a date, b date", date_ranges).select(
        "*", dates.working_days_between("a", "b")
    )
    for start, end, actual in df.collect():
        days = (start + timedelta(offset + 1) for offset in range((end - start).days))
        assert actual == sum(day.weekday() < 5 for day in days)


def test_counts_second_boundaries_and_ignores_dst(spark):
    before_dst = datetime(2024, 9, 7, 23, 59, 59, 900_000)
    end_times = [
        before_dst + timedelta(seconds=seconds) for seconds in (0.05, 0.2, 7200, -0.95)
    ] + [None]
    df = make_df(
        spark,
        "a timestamp_ntz, b timestamp_ntz",
        [(before_dst, end) for end in end_times],
    )
    actual = [
        row[0] for row in df.select(dates.second_boundaries_between("a", "b")).collect()
    ]
    assert actual == [0, 1, 7200, -1, None]


def test_csv_fields_round_trip(spark):
    expected = {
        'a,"b,c","say ""hi""",, d ': ["a", "b,c", 'say "hi"', "", " d "],
        '24" screen,"two\r\nlines"': ['24" screen', "two\r\nlines"],
        ",": ["", ""],
        '""': [""],
    }
    fields = csv_text.split_fields("text")
    assert evaluate_expression(spark, fields, expected) == expected
    serialized = evaluate_expression(spark, csv_text.join_fields(fields), expected)
    reparsed = evaluate_expression(spark, fields, serialized.values())
    assert {record: reparsed[serialized[record]] for record in expected} == expected


def test_parses_long_field_with_many_escaped_quotes(spark):
    record = 'a,"' + 'x"",' * 20_000 + '",b'
    lengths = F.transform(csv_text.split_fields("text"), F.length)
    assert evaluate_expression(spark, lengths, [record]) == {record: [1, 60_000, 1]}
    assert evaluate_expression(
        spark, csv_text.ends_inside_quotes("text"), [record]
    ) == {record: False}
