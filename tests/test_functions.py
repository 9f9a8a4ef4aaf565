from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import array, lit

from coverhouse.functions import dates, insurance, numbers, text
from coverhouse.session import create_literal_df
from tests.made_up import TODAY


@pytest.fixture
def check(spark):
    """Return a helper that checks a column expression against (*inputs, expected) tuples."""

    def assert_expression(expression, schema, *cases):
        df = create_literal_df(spark, [case[:-1] for case in cases], schema)
        assert [row[0] for row in df.select(expression).collect()] == [
            case[-1] for case in cases
        ]

    return assert_expression


def test_age_counts_completed_years(check):
    check(
        dates.age_in_years("born", "day"),
        "born date, day date",
        (date(2000, 2, 29), date(2025, 2, 28), 24),
        (date(2000, 2, 29), date(2025, 3, 1), 25),
        (date(1985, 7, 9), TODAY, 40),
        (date(2025, 7, 10), TODAY, -1),
        (None, TODAY, None),
    )


def test_premium_tiers_include_their_lower_bound(check):
    check(
        insurance.premium_tier("premium"),
        "premium decimal(12,2)",
        (Decimal("499999.99"), "Low"),
        (Decimal("500000"), "Medium"),
        (Decimal("1999999.99"), "Medium"),
        (Decimal("2000000"), "High"),
        (None, "Unknown"),
    )


def test_policy_is_active_on_start_and_end_dates(check):
    check(
        insurance.policy_status(lit(TODAY)),
        "start_date date, end_date date",
        (date(2025, 7, 10), None, "Future"),
        (TODAY, TODAY, "Active"),
        (None, date(2025, 7, 8), "Expired"),
        (TODAY, None, "Unknown"),
    )


def test_calendar_years_between_ignores_month_and_day(check):
    check(
        dates.calendar_years_between("first", "last"),
        "first date, last date",
        (date(2024, 1, 1), date(2024, 12, 31), 0),
        (date(2024, 12, 31), date(2025, 1, 1), 1),
    )


def test_exact_hours_uses_wall_clock_time_across_dst_transition(check):
    check(
        dates.exact_hours("first", "last"),
        "first timestamp_ntz, last timestamp_ntz",
        (datetime(2025, 3, 9, 1, 30), datetime(2025, 3, 9, 4), 2.5),
        (datetime(2025, 1, 2), datetime(2025, 1, 1), -24.0),
        (datetime(2025, 1, 2), None, None),
    )


def test_calendar_attributes_use_iso_week_and_calendar_year(check):
    attributes = dates.calendar_attributes("day")
    check(
        array(
            attributes["day_of_week"],
            attributes["week_of_year"],
            attributes["year_actual"],
        ),
        "day date",
        (date(2024, 12, 30), [0, 1, 2024]),
        (date(2021, 1, 1), [4, 53, 2021]),
    )


def test_months_before_clamps_to_month_end():
    assert dates.months_before(date(2025, 3, 31), 1) == date(2025, 2, 28)
    assert dates.months_before(TODAY, 19) == date(2023, 12, 9)


def test_parse_integer_accepts_float_formatted_ids(check):
    check(
        numbers.parse_integer("id"),
        "id string",
        ("123.0", 123),
        ("1.2345678E7", 12345678),
        ("9223372036854775807.0", 2**63 - 1),
        ("1.5", None),
        ("abc", None),
    )


def test_amounts_are_truncated_toward_zero(check):
    cases = [(Decimal("1.99"), 1), (Decimal("-1.99"), -1), (None, None)]
    check(numbers.truncate("amount"), "amount decimal(12,2)", *cases)


def test_compound_growth_is_zero_after_total_loss_despite_overflow(spark):
    rates_df = spark.range(2001, numPartitions=1).selectExpr(
        "IF(id < 2000, 900, -100) AS rate"
    )
    assert rates_df.agg(numbers.compound_growth("rate")).first()[0] == 0


def test_normalize_text_normalizes_case_and_whitespace_but_preserves_accents(check):
    cases = [(" ÉKA \t\r\n Putri ", "éka putri"), (" \n", None), (None, None)]
    check(text.normalize_text("name"), "name string", *cases)
