"""Tests for delivery lineage and for late-arriving or multipart extracts."""

from datetime import date

import pytest

from coverhouse.jobs.lineage import record_load_lineage, trace_warehouse_rows
from coverhouse.plans import dashboards
from coverhouse.plans.audit import AUDIT
from coverhouse.plans.dimensions import CUSTOMER, POLICY, all_versions, backfill_extract
from coverhouse.plans.facts import (
    CLAIM,
    INVESTMENT,
    REGISTRATION,
    accepted_rows,
    read_fact_with_rejects,
)
from coverhouse.plans.lineage import (
    DELIVERIES,
    begin_run,
    get_delivery_usage,
    get_row_lineage,
)
from coverhouse.plans.refresh import refresh
from coverhouse.sources.catalog import open_sources
from coverhouse.storage.table import Table
from tests.compare import assert_matches_sql, assert_tables_equal, values
from tests.made_up import APRIL, JANUARY, TODAY

PRODUCTS = [{"product_id": 1}]


def policy(policy_id: str, customer: int = 1, **attrs) -> dict:
    return dict(
        policy_id=policy_id,
        customer_id=customer,
        product_id=1,
        start_date=APRIL,
        **attrs,
    )


def make_policyholder(customer_id: int, extract_date: date = TODAY, **attrs) -> dict:
    return dict(customer_id=customer_id, extract_date=extract_date, **attrs)


@pytest.fixture
def night(spark, tables, warehouse, tmp_path):
    """Return a helper that runs an incremental refresh on partial rows keyed by table name."""

    def run_refresh(run_date=TODAY, options=None, **rows):
        options = {"dashboards": [], "incremental": True, **(options or {})}
        refresh(
            open_sources(spark, tables(**rows)),
            warehouse,
            str(tmp_path),
            run_date,
            **options,
        )

    return run_refresh


def test_multipart_extract_produces_same_facts_and_dashboards_as_full_extract(
    spark, delivered, warehouse, tmp_path
):
    report_df = record_load_lineage(spark, delivered, str(tmp_path))
    assert_matches_sql(report_df, "record_load_lineage", delivered)
    late_df = report_df.filter("run_number = 3 AND table_name = 'fact_registration'")
    assert values(
        late_df, "records_used > 0", "records_used + records_rejected = records"
    ) == [(True, True)]
    fact_df = accepted_rows(warehouse, REGISTRATION).select(
        *REGISTRATION.columns, "batch_id"
    )
    assert_matches_sql(fact_df, "load_fact_registration", delivered)
    for name, dashboard in dashboards.DASHBOARDS.items():
        dashboard_df = dashboard.compute(warehouse, TODAY)
        assert_matches_sql(dashboard_df, f"dashboard_{name}", delivered)
    audit_df = warehouse.table(AUDIT).read([TODAY]).drop("run_date")
    assert_matches_sql(audit_df, "load_audit", delivered)

    rerun_lineage_df = trace_warehouse_rows(spark, delivered, str(tmp_path))
    assert_matches_sql(rerun_lineage_df, "trace_warehouse_rows", delivered)
    assert_tables_equal(
        get_delivery_usage(warehouse).select(report_df.columns), report_df
    )


@pytest.mark.parametrize("first_is_incremental", [True, False])
def test_later_parts_are_upserted_into_same_day_extract(
    warehouse, night, first_is_incremental
):
    def make_investment(investment_id):
        return dict(investment_id=investment_id, policy_id="P1", investment_date=APRIL)

    night(
        options={"incremental": first_is_incremental},
        products=PRODUCTS,
        policyholders=[make_policyholder(1, referral_code="REF")],
        policies=[
            policy("P1", premium=10),
            policy("P2", premium=20),
            policy("P4", customer=2),
        ],
        investments=[make_investment("I1")],
    )
    night(
        policyholders=[make_policyholder(2)],
        policies=[policy("P2", premium=25), policy("P3", premium=30)],
        investments=[make_investment("I2")],
    )
    columns = (
        "policy_id",
        "premium_amount",
        "referral_flag",
        "reject_reason",
        "run_number",
    )
    assert values(read_fact_with_rejects(warehouse, REGISTRATION), *columns) == [
        ("P1", 10, True, None, 1),
        ("P2", 25, True, None, 2),
        ("P3", 30, True, None, 2),
        ("P4", None, False, None, 1),
    ]
    assert values(accepted_rows(warehouse, INVESTMENT), "investment_id") == ["I1", "I2"]


def test_new_run_date_starts_new_extract_including_early_arriving_parts(
    warehouse, night
):
    night(
        APRIL,
        products=PRODUCTS,
        policyholders=[make_policyholder(1, APRIL)],
        policies=[policy("ended", extract_date=APRIL), policy("early")],
    )
    night(policyholders=[make_policyholder(1)], policies=[policy("on time")])
    assert values(read_fact_with_rejects(warehouse, REGISTRATION), "policy_id") == [
        "early",
        "on time",
    ]


def test_late_delivery_is_recorded_as_deferred_until_backfilled(
    spark, tables, warehouse, night
):
    def refresh_dimensions(*policyholders):
        night(options={"run_mode": "dimension_only"}, policyholders=[*policyholders])

    refresh_dimensions(make_policyholder(1, APRIL), make_policyholder(1))
    refresh_dimensions(make_policyholder(2, APRIL))
    refresh_dimensions(make_policyholder(2, APRIL), make_policyholder(1))
    late_df = open_sources(
        spark, tables(policyholders=[make_policyholder(2, APRIL)])
    ).read("policyholders")
    backfill_extract(warehouse, CUSTOMER, late_df, APRIL)
    refresh_dimensions(make_policyholder(2, APRIL))
    april_df = warehouse.table(DELIVERIES).read().filter("extract_date < run_date")
    assert values(april_df, "run_number", "outcome", "records_set_aside") == [
        (1, "applied", 0),
        (2, "set_aside", 1),
        (3, "set_aside", 1),
        (4, "applied", 0),
    ]
    assert values(all_versions(warehouse, CUSTOMER), "customer_id") == [1, 2]


def test_restart_does_not_duplicate_deliveries_and_relinked_rows_keep_lineage(
    warehouse, night, monkeypatch
):
    night(
        APRIL,
        claims=[
            dict(claim_id="C", policy_id="P", claim_date=APRIL, extract_date=JANUARY)
        ],
    )
    dim_rows = dict(policyholders=[make_policyholder(1)], policies=[policy("P")] * 2)
    publish = Table.publish

    def fail_on_claim_publish(table, *args, **kwargs):
        if table.layout.name == CLAIM.name:
            raise ConnectionError("the cluster is gone")
        publish(table, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Table, "publish", fail_on_claim_publish)
        night(**dim_rows)
    assert values(warehouse.table(DELIVERIES).read([2]), "outcome") == ["pending"] * 3
    night(**dim_rows)
    assert warehouse.table(DELIVERIES).read().count() == 4
    columns = (
        "record_id",
        "reject_reason",
        "run_date",
        "batch_id",
        "rows_received",
        "outcome",
    )
    assert values(get_row_lineage(warehouse, [CLAIM, POLICY]), *columns) == [
        ("C", None, APRIL, "CLAIM_FACT_20250401_020000", 1, "applied"),
        ("P", None, TODAY, "POLICY_LOAD_20250709_010000", 2, "applied"),
    ]


def test_fingerprints_match_only_for_identical_row_sets(spark, tables, warehouse):
    name_row = make_policyholder(1, customer_name="A")
    address_row = make_policyholder(1, address="A")
    other_row = make_policyholder(2)
    deliveries = [
        [name_row, other_row],
        [other_row, name_row, name_row],
        [address_row, other_row],
        [name_row],
        [name_row, other_row | {"address": ""}],
    ]
    for run_num, rows in enumerate(deliveries, 1):
        sources = open_sources(spark, tables(policyholders=rows))
        assert (
            begin_run(warehouse, sources, [CUSTOMER], TODAY, run_id=str(run_num))
            == run_num
        )
    _, fingerprints = zip(
        *values(warehouse.table(DELIVERIES).read(), "run_number", "fingerprint")
    )
    assert [*map(fingerprints.index, fingerprints)] == [0, 0, 2, 3, 4]
