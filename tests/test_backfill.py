"""Test that a backfill produces the same warehouse state as loading every extract on time."""

from itertools import product

import pytest

from coverhouse.cli import main
from coverhouse.jobs.dimensions import load_dim_policy
from coverhouse.plans.audit import AUDIT
from coverhouse.plans.backfill import backfill
from coverhouse.plans.dimensions import (
    CUSTOMER,
    POLICY,
    all_versions,
    backfill_extract,
    load_dimensions,
    get_deferred_counts_by_date,
)
from coverhouse.plans.facts import CLAIM, INVESTMENT, accepted_rows
from coverhouse.plans.lineage import get_delivery_usage
from coverhouse.plans.refresh import refresh
from coverhouse.sources.catalog import MissingSourceError, open_sources
from tests.compare import assert_matches_sql, get_file_mtimes, values
from tests.made_up import APRIL, EXTRACT_DATES, JANUARY, OCTOBER, TODAY


def make_policyholder(customer_id, extract_date, address=None):
    return {
        "customer_id": customer_id,
        "extract_date": extract_date,
        "address": address,
    }


def policy(policy_id, extract_date, customer, status=None):
    return {
        "policy_id": policy_id,
        "extract_date": extract_date,
        "customer_id": customer,
        "status": status,
    }


@pytest.mark.parametrize("missed", [[OCTOBER], [JANUARY], [JANUARY, APRIL]], ids=str)
def test_backfill_matches_on_time_load_for_all_policy_histories(
    spark, tables, warehouse, tmp_path, missed
):
    policy_states = [None, (1, "Active"), (1, None), (2, "Active"), (2, "Lapsed")]
    policies = [
        policy(f"P{index}", day, *state)
        for index, state_sequence in enumerate(
            product(policy_states, repeat=len(EXTRACT_DATES))
        )
        for day, state in zip(EXTRACT_DATES, state_sequence)
        if state
    ]
    holders = [
        make_policyholder(1, day, address)
        for day, address in zip(EXTRACT_DATES, "ABAC")
    ]
    source_dir = tables(
        policies=policies * 2, policyholders=[*holders, make_policyholder(2, JANUARY)]
    )
    on_time_sources = sources = open_sources(spark, source_dir)
    for day in missed:
        on_time_sources = on_time_sources.without_extracts_of(day)
    load_dimensions(warehouse, on_time_sources, [POLICY])
    keys_before = values(
        all_versions(warehouse, POLICY), "policy_key", "policy_id", "customer_id"
    )

    assert backfill(warehouse, sources, missed) == {
        "dim_customer": missed,
        "dim_policy": missed,
    }
    history_df = load_dim_policy(spark, sources, str(tmp_path))
    assert_matches_sql(history_df, "load_dim_policy", source_dir)
    assert set(keys_before) < set(
        values(history_df, "policy_key", "policy_id", "customer_id")
    )
    assert history_df.select("policy_key").distinct().count() == history_df.count()


def test_customer_only_backfill_relinks_historical_policy_versions(
    spark, tables, warehouse
):
    holders = [
        make_policyholder(1, day, address) for day, address in zip(EXTRACT_DATES, "ABA")
    ]
    policies = [
        policy("P", OCTOBER, 1),
        policy("P", APRIL, None),
        policy("Q", OCTOBER, 1),
    ]
    sources = open_sources(spark, tables(policyholders=holders, policies=policies))
    load_dimensions(warehouse, sources.without_extracts_of(JANUARY), [POLICY])
    backfill_extract(warehouse, CUSTOMER, sources.read("policyholders"), JANUARY)
    customers_df = all_versions(warehouse, CUSTOMER).selectExpr(
        "customer_key", "valid_from AS since"
    )
    joined_df = all_versions(warehouse, POLICY).join(customers_df, "customer_key")
    assert values(joined_df, "policy_id", "since") == [("P", JANUARY), ("Q", APRIL)]


def test_rejects_invalid_backfill_before_writing(spark, tables, warehouse):
    holders = [
        make_policyholder(1, day, address)
        for day, address in zip(EXTRACT_DATES, "ABAA")
    ]
    sources = open_sources(
        spark, tables(policyholders=[*holders, make_policyholder(2, APRIL)])
    )
    for batch in (sources.without_extracts_of(JANUARY), sources):
        load_dimensions(warehouse, batch.delivered(through=APRIL), [CUSTOMER])
    mtimes_before = get_file_mtimes(warehouse.root)
    with pytest.raises(MissingSourceError, match="policyholders of 2025-04-01"):
        backfill(warehouse, sources.delivered(through=JANUARY))
    with pytest.raises(MissingSourceError, match="policyholders of 2025-01-01"):
        backfill(warehouse, sources.without_extracts_of(JANUARY))
    assert get_file_mtimes(warehouse.root) == mtimes_before
    load_dimensions(warehouse, sources, [CUSTOMER], close_missing=True)
    with pytest.raises(ValueError, match="has gaps"):
        backfill(warehouse, sources)


def test_late_extract_with_conflicting_rows_leaves_dimension_unchanged(
    spark, tables, warehouse
):
    holders = [
        make_policyholder(1, JANUARY, "A"),
        make_policyholder(1, JANUARY, "B"),
        make_policyholder(1, APRIL, "C"),
    ]
    sources = open_sources(spark, tables(policyholders=holders))
    load_dimensions(warehouse, sources.without_extracts_of(JANUARY), [CUSTOMER])
    with pytest.raises(Exception, match="different rows for customer_id 1"):
        backfill(warehouse, sources, [JANUARY])
    assert values(all_versions(warehouse, CUSTOMER), "address") == ["C"]


def test_retry_after_failure_updates_facts_audit_and_lineage(
    spark, tables, warehouse, tmp_path, monkeypatch, capsys
):
    policy_ids = ("sold", "brief")
    source_dir = tables(
        policyholders=[
            make_policyholder(1, OCTOBER),
            make_policyholder(2, JANUARY),
            make_policyholder(1, TODAY),
        ],
        policies=[policy("sold", OCTOBER, 1), policy("other", TODAY, 1)]
        + [policy(key, JANUARY, 2) for key in policy_ids],
        claims=[
            dict(claim_id=key, policy_id=key, claim_date=APRIL) for key in policy_ids
        ],
        investments=[
            dict(investment_id=key, policy_id=key, investment_date=APRIL)
            for key in policy_ids
        ],
    )
    sources = open_sources(spark, source_dir)
    on_time_sources = sources.without_extracts_of(JANUARY)
    for batch, mode in ((on_time_sources, "full"), (sources, "dimension_only")):
        refresh(batch, warehouse, str(tmp_path), TODAY, run_mode=mode, dashboards=[])
    assert values(accepted_rows(warehouse, CLAIM), "claim_id", "customer_id") == [
        ("sold", 1)
    ]

    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr("coverhouse.plans.backfill.update_facts", None)
        backfill(warehouse, sources)
    assert get_deferred_counts_by_date(warehouse, POLICY) == {JANUARY: 2}

    command = f"backfill --parquet {source_dir} --warehouse {warehouse.root} --run-date {TODAY}".split()
    assert main(command) == 0
    assert "dim_policy: 2025-01-01" in capsys.readouterr().out
    for fact in (CLAIM, INVESTMENT):
        accepted_df = accepted_rows(warehouse, fact)
        assert values(accepted_df, fact.grain, "customer_id") == [
            ("brief", 2),
            ("sold", 2),
        ]
    audit_df = warehouse.table(AUDIT).read().filter("fact_name = 'claim'")
    assert set(values(audit_df, "rows_kept", "rows_rejected")) == {(2, 0)}
    late_usage_df = get_delivery_usage(warehouse).filter(
        f"extract_date = DATE '{JANUARY}'"
    )
    assert values(
        late_usage_df, "table_name", "run_number", "outcome", "records_used"
    ) == [
        ("dim_customer", 2, "applied", 1),
        ("dim_policy", 2, "applied", 2),
    ]

    mtimes_before = get_file_mtimes(warehouse.root)
    assert main(command) == 0
    assert "Nothing to backfill" in capsys.readouterr().out
    assert get_file_mtimes(warehouse.root) == mtimes_before
