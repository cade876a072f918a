"""Tests for row-level expressions and tail probabilities. All malformed input is synthetic."""

import csv
import math
import random
from datetime import date

import pytest
from pandas.tseries.holiday import USFederalHolidayCalendar
from pyspark.sql import functions as F

from returnscope.functions import dates, parsing, pricing, tails
from returnscope.operators.frames import create_local_df


def assert_expression_results(spark, expression, schema, cases):
    """Assert that ``expression`` returns ``expected`` for each ``(*inputs, expected)`` case."""
    df = create_local_df(spark, [case[:-1] for case in cases], schema)
    results = df.select(expression(*map(F.col, df.columns))).collect()
    assert [result for (result,) in results] == [case[-1] for case in cases]


def test_parse_date_requires_full_match_without_trimming(spark):
    valid = {
        "2020-02-29": date(2020, 2, 29),
        "5/13/1971": date(1971, 5, 13),
        "05/03/1971": date(1971, 5, 3),
        "0001-01-01": date(1, 1, 1),
        "1582-10-10": date(1582, 10, 10),
        "12/31/9999": date(9999, 12, 31),
    }
    invalid = [
        *[
            "2021-02-29",
            "31/12/2020",
            "0000-01-01",
            "1/1/0000",
            "2020-1-5",
            "2020",
            "1/1/20",
        ],
        *[" 2020-01-10", "2020-01-10\n", "2020-01-10T00", "２０２０-01-10", "", None],
    ]
    cases = [*valid.items(), *((text, None) for text in invalid)]
    assert_expression_results(spark, parsing.parse_date, "text string", cases)


def test_parse_number_accepts_only_finite_decimals(spark):
    valid = {"41.50": 41.5, "-.5": -0.5, "+3": 3.0, "1.2e1": 12.0, "7.": 7.0}
    invalid = [
        "$41.50",
        "15%",
        " 5",
        "1d",
        "0x10",
        "1e999",
        "Infinity",
        ".",
        "1,000",
        None,
    ]
    cases = [*valid.items(), *((text, None) for text in invalid)]
    assert_expression_results(spark, parsing.parse_number, "text string", cases)


def test_csv_records_round_trip(spark):
    rng = random.Random(3)
    records = [
        ["".join(rng.choices('ab ,"é', k=rng.randrange(4))) for _ in range(3)]
        for _ in range(200)
    ]
    records.append(['long "quoted", ' * 20_000, "", "end"])
    lines = []
    csv.writer(type("Sink", (), {"write": lines.append}), lineterminator="").writerows(
        records
    )
    assert_expression_results(
        spark,
        parsing.split_csv_record,
        "line string",
        list(zip(lines, records, strict=True)),
    )


def test_split_csv_record_returns_null_for_malformed_quoting(spark):
    malformed = ['a,"open', 'in"side', '"closed"early', '"a" ,b', ' "a",b', '"""']
    assert_expression_results(
        spark,
        parsing.split_csv_record,
        "line string",
        [(line, None) for line in malformed],
    )


def test_price_features(spark):
    schema = "price double, discount double"
    assert_expression_results(
        spark,
        pricing.msrp,
        schema,
        [(100.0, 0.2, 80.0), (100.0, 1.0, 0.0), (None, 0.2, None)],
    )
    assert_expression_results(
        spark,
        pricing.price_sensitivity,
        schema,
        [(100.0, 0.2, 0.0025), (100.0, 1.0, None)],
    )


def test_seasons(spark):
    seasons = (
        ["Winter"] * 2 + ["Spring"] * 3 + ["Summer"] * 3 + ["Fall"] * 3 + ["Winter"]
    )
    cases = [
        (date(2020, month, 1), season) for month, season in enumerate(seasons, start=1)
    ]
    assert_expression_results(
        spark, dates.season, "day date", [*cases, (None, "Winter")]
    )


def test_age_counts_completed_years(spark):
    leap_day = date(2000, 2, 29)
    cases = [
        (leap_day, date(2021, 2, 28), 20),
        (leap_day, date(2021, 3, 1), 21),
        (leap_day, date(2020, 2, 29), 20),
        (leap_day, date(2000, 2, 28), -1),
        (None, leap_day, None),
    ]
    assert_expression_results(
        spark, dates.completed_years, "birth date, day date", cases
    )


def test_holiday_flag_marks_only_observed_dates_in_calendar_range(spark):
    expected_flags = {
        date(2021, 7, 4): 0,
        date(2021, 7, 5): 1,
        date(2021, 12, 31): 1,
        date(2020, 6, 19): 0,
        date(2021, 6, 18): 1,
        date(2016, 12, 26): 0,
        None: 0,
    }
    assert_expression_results(
        spark,
        lambda _: dates.holiday_flag("day"),
        "day date",
        list(expected_flags.items()),
    )
    assert len(dates.observed_holidays()) == 84


def test_holidays_match_pandas():
    start, end = date(1980, 1, 1), date(2060, 12, 31)
    expected = [day.date() for day in USFederalHolidayCalendar().holidays(start, end)]
    assert dates.observed_holidays(start, end) == expected


@pytest.mark.parametrize("x", [1e-6, 0.3, 1.7, 1.8, 2.9, 3.1, 5.4, 40.0, 1200.0])
def test_tail_probabilities_match_closed_forms(x):
    def close_to(value):
        return pytest.approx(value, rel=1e-10, abs=0)

    assert tails.chi_square_tail(x, 1) == close_to(math.erfc(math.sqrt(x / 2)))
    poisson_cdf = sum((x / 2) ** k / math.factorial(k) for k in range(25)) * math.exp(
        -x / 2
    )
    assert tails.chi_square_tail(x, 50) == close_to(poisson_cdf)
    assert tails.student_tail(-x, 1) == close_to(2 * math.atan(1 / x) / math.pi)
    root = math.sqrt(2 + x * x)
    assert tails.student_tail(x, 2) == close_to(2 / (root * (root + x)))


@pytest.mark.parametrize("dof", [1e7, 1e10, 1e13])
@pytest.mark.parametrize("statistic", [0.0, 0.5, 1.7, 1.8, 6.0])
def test_student_tail_converges_to_normal_for_large_samples(statistic, dof):
    normal_tail = math.erfc(statistic / math.sqrt(2))
    assert tails.student_tail(statistic, dof) == pytest.approx(
        normal_tail, rel=1e-6 + 400 / dof, abs=0
    )
