"""Tests that compare approximate results with exact values."""

import math
from collections import defaultdict
from datetime import timedelta
from decimal import Decimal

import pytest

from coverhouse.plain_sql import expand_sql_references
from coverhouse.reports.claims import approx_claim_percentiles
from coverhouse.reports.investments import portfolio_rate_of_return
from coverhouse.reports.sales import approx_customer_reach
from tests.compare import records, run_sql, values
from tests.made_up import TODAY


@pytest.fixture(params=["awkward", "largest"])
def folder(request, awkward, data_root):
    return awkward if request.param == "awkward" else str(data_root / "sf0.1")


def test_approx_reach_is_within_three_percent(spark, folder):
    exact_result = run_sql(
        """
        SELECT ['month_channel', 'month', 'channel', 'total'][1 + grouping(m, activity_channel)],
               m, activity_channel, count(DISTINCT customer_id)
        FROM (SELECT *, date_trunc('month', activity_date)::DATE AS m FROM sales_activities)
        WHERE status = 'Completed' AND customer_id IS NOT NULL AND m IS NOT NULL
        GROUP BY CUBE (m, activity_channel)
        """,
        folder,
    )
    approx_counts, exact_counts = (
        {
            tuple(group): customer_count
            for *group, customer_count in map(dict.values, records(rows))
        }
        for rows in (approx_customer_reach(spark, folder), exact_result)
    )
    assert approx_counts == pytest.approx(exact_counts, rel=0.03, abs=1)


def test_approx_percentiles_are_observed_values_within_rank_tolerance(spark, folder):
    sql = (
        "SELECT claim_type, claim_amount AS amount, decision_date - claim_date AS days"
    )
    claims_by_type = defaultdict(list)
    for claim in records(
        run_sql(expand_sql_references(f"{sql} FROM $latest_claims"), folder)
    ):
        claims_by_type[claim["claim_type"]].append(claim)
    report = records(approx_claim_percentiles(spark, folder))
    assert {row["claim_type"] for row in report} == claims_by_type.keys()
    for row in report:
        group = claims_by_type[row.pop("claim_type")]
        assert row.pop("claim_count") == len(group)
        for column, estimate in row.items():
            measure, percentile = column.split("_p")
            sample = [claim[measure] for claim in group if claim[measure] is not None]
            assert estimate in (sample or [None])
            quantile = int(percentile) / 100
            assert sum(value < estimate for value in sample) <= (
                quantile + 0.001
            ) * len(sample)
            assert sum(value <= estimate for value in sample) >= (
                quantile - 0.001
            ) * len(sample)


def test_growth_factor_reproduces_end_value_for_each_policy(spark, folder):
    sql = """
        SELECT policy_id, amount, (last_return_date - investment_date) / 365 AS years, growth
        FROM investments JOIN $investment_growth USING (investment_id)
        WHERE policy_id IS NOT NULL AND amount > 0 AND years > 0
    """
    holdings_by_policy = defaultdict(list)
    for policy_id, amount, years, growth in map(
        dict.values, records(run_sql(expand_sql_references(sql), folder))
    ):
        holdings_by_policy[policy_id].append((float(amount), years, growth))

    def future_value(factor, holdings):
        return sum(amount * factor**years for amount, years, _ in holdings)

    report = records(portfolio_rate_of_return(spark, folder))
    assert sorted(row["policy_id"] for row in report) == sorted(holdings_by_policy)
    for row in report:
        holdings = holdings_by_policy[row["policy_id"]]
        end_value = sum(amount * growth for amount, _, growth in holdings)
        assert row["investment_count"] == len(holdings)
        assert float(row["invested"]) == pytest.approx(future_value(1, holdings))
        assert row["end_value"] == pytest.approx(end_value)
        if future_value(0.01, holdings) <= end_value <= future_value(100, holdings):
            assert math.isclose(
                future_value(row["growth_factor"], holdings), end_value, rel_tol=1e-9
            )
        else:
            assert row["growth_factor"] is None


def test_one_year_growth_factor_matches_rate_and_is_null_below_lower_bound(
    spark, tables
):
    rates = ["8", "-99", "-99.01"]
    purchase = {"amount": Decimal(100), "investment_date": TODAY - timedelta(days=365)}
    folder = tables(
        investments=[
            {"investment_id": rate, "policy_id": rate, **purchase} for rate in rates
        ],
        investment_returns=[
            dict(
                return_id=r,
                investment_id=r,
                return_date=TODAY,
                return_percentage=Decimal(r),
            )
            for r in rates
        ],
    )
    factors = dict(
        values(portfolio_rate_of_return(spark, folder), "policy_id", "growth_factor")
    )
    assert factors == pytest.approx({"8": 1.08, "-99": 0.01, "-99.01": None})
