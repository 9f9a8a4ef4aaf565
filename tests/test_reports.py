"""Test reports on small datasets against manually calculated results."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from coverhouse.reports.investments import fund_value_monthly, nav_series
from coverhouse.reports.service import kpi_service_level
from tests.compare import records, values
from tests.made_up import APRIL


@pytest.mark.parametrize(
    "bought_on", [None, date(2052, 1, 1), date(2025, 4, 1)], ids=str
)
def test_fund_value_equals_units_times_latest_nav(spark, tables, bought_on):
    purchase = {"initial_nav": Decimal(100), "units_purchased": Decimal(10)}
    loss = {"return_id": "R", "return_date": APRIL, "return_percentage": Decimal(-10)}
    source_dir = tables(
        investments=[{"investment_id": "I", "investment_date": bought_on, **purchase}],
        investment_returns=[{"investment_id": "I", **loss}],
    )
    assert values(nav_series(spark, source_dir), "10 * current_nav") == [900]
    monthly_values = values(
        fund_value_monthly(spark, source_dir),
        "month_start",
        "purchased",
        "closing_value",
    )
    assert monthly_values == [
        (date(2025, month, 1), 1000 * (month == 4), 900) for month in (4, 5, 6, 7)
    ]


def test_service_level_ignores_future_events_and_flags_invalid_resolution_times(
    spark, tables
):
    march = datetime(2025, 3, 10)
    june = datetime(2025, 6, 1)
    resolution_times = [
        datetime(2025, 3, 15),
        datetime(2025, 3, 16),
        datetime(2025, 3, 9),
        june,
    ]
    intervals = [(march, resolved_at) for resolved_at in resolution_times] + [
        (june, june)
    ]
    interactions = [
        {
            "service_id": str(number),
            "interaction_date": started_at,
            "resolution_time": resolved_at,
        }
        for number, (started_at, resolved_at) in enumerate(intervals)
    ]
    report_df = kpi_service_level(
        spark, tables(service_interactions=interactions), run_date=APRIL
    )
    assert records(report_df.drop("interaction_type")) == [
        {
            "month_start": date(2025, 3, 1),
            "interactions": 4,
            "in_time": 1,
            "late": 1,
            "overdue": 1,
            "impossible": 1,
            "service_level": pytest.approx(100 / 3),
        }
    ]
