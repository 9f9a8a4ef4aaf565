from datetime import date

import pytest

from coverhouse.jobs import incremental as jobs
from coverhouse.jobs.streams import stream_fact_sales_activity
from coverhouse.plans.audit import AUDIT, write_audit
from coverhouse.plans.dimensions import load_dimensions
from coverhouse.plans.facts import (
    CLAIM,
    INVESTMENT,
    SALES_ACTIVITY,
    DimensionKeys,
    accepted_rows,
    read_fact_with_rejects,
    build_fact_rows,
    load_fact,
    rejected_rows,
    get_stored_metrics,
)
from coverhouse.plans.incremental import (
    CLAIM_INTAKE,
    SALES_SNAPSHOTS,
    load_or_defer_claims,
    upsert_fact,
)
from coverhouse.sources.catalog import open_sources
from coverhouse.storage.table import Table, Warehouse
from tests.compare import assert_tables_equal, records, values
from tests.made_up import APRIL, JANUARY, OCTOBER, TODAY


def claim(claim_id: str, claim_date: date, policy: str = "P") -> dict:
    return {"claim_id": claim_id, "policy_id": policy, "claim_date": claim_date}


def assert_stats_match_rows(warehouse, fact):
    rows = records(read_fact_with_rejects(warehouse, fact))
    rejected_count = sum(row["reject_reason"] is not None for row in rows)
    assert get_stored_metrics(warehouse, fact) == {
        "greatest": max((row[fact.grain] for row in rows), default=None),
        "kept": len(rows) - rejected_count,
        "rejected": rejected_count,
        **{
            f"no_{name}": [r[key] for r in rows].count(None)
            for name, key in fact.required.items()
        },
    }


@pytest.fixture
def upsert(spark, tables, one_policy):
    def upsert_claims(*claims):
        upsert_fact(
            one_policy, open_sources(spark, tables(claims=list(claims))), CLAIM, TODAY
        )
        assert_stats_match_rows(one_policy, CLAIM)
        return accepted_rows(one_policy, CLAIM)

    return upsert_claims


def test_claim_date_change_drops_empty_partition_and_preserves_others(
    spark, tables, one_policy, upsert
):
    source_dir = tables(claims=[claim("stays", OCTOBER), claim("moves", JANUARY)])
    load_fact(one_policy, open_sources(spark, source_dir), CLAIM, APRIL)
    table = one_policy.table(CLAIM.layout)
    files = table.read([202410]).inputFiles()
    keys = values(table.read(), "claim_id", "claim_key")
    stored_df = upsert(claim("moves", APRIL))
    assert table.partitions() == ["202410", "202504"]
    assert table.read([202410]).inputFiles() == files
    assert values(stored_df, "claim_id", "claim_key") == keys
    assert_tables_equal(upsert(claim("moves", APRIL)), stored_df)
    assert_tables_equal(upsert(), stored_df)


def test_upsert_moves_claim_between_accepted_and_rejected_rows(one_policy, upsert):
    upsert(claim("A", APRIL))
    assert upsert(claim("A", APRIL, policy="unknown")).isEmpty()
    assert values(rejected_rows(one_policy, CLAIM), "reject_reason") == ["policy"]
    assert values(upsert(claim("A", APRIL)), "claim_id") == ["A"]
    assert rejected_rows(one_policy, CLAIM).isEmpty()


def test_inserting_new_claims_does_not_rewrite_existing_files(one_policy, upsert):
    upsert(claim("A", APRIL), claim("orphan", APRIL, policy="unknown"))
    files_before = read_fact_with_rejects(one_policy, CLAIM).inputFiles()
    assert values(upsert(claim("B", APRIL)), "claim_id") == ["A", "B"]
    assert set(files_before) < set(
        read_fact_with_rejects(one_policy, CLAIM).inputFiles()
    )


def test_older_delivery_does_not_overwrite_newer_record(upsert):
    upsert(claim("A", APRIL))
    assert values(
        upsert(claim("A", JANUARY) | {"extract_date": APRIL}), "claim_date"
    ) == [APRIL]


def test_stored_facts_are_relinked_when_dimensions_change(
    spark, tables, one_policy, upsert
):
    def run_load(day, holders, close_missing=False):
        policies = [
            dict(policy_id=p, customer_id=c, extract_date=day)
            for p, c in holders.items()
        ]
        customers = [
            dict(customer_id=customer_id, extract_date=day) for customer_id in (1, 2)
        ]
        batch = open_sources(spark, tables(policies=policies, policyholders=customers))
        load_dimensions(one_policy, batch, CLAIM.dimensions, day, close_missing)
        upsert_fact(one_policy, batch, CLAIM, day)
        assert_stats_match_rows(one_policy, CLAIM)
        return values(
            accepted_rows(one_policy, CLAIM), "claim_id", "customer_id", "decision_date"
        )

    out_of_range_date = date(2031, 1, 1)
    upsert(
        claim("A", APRIL),
        claim("B", APRIL, policy="Q") | {"decision_date": out_of_range_date},
    )
    assert run_load(date(2025, 7, 10), {"P": 2, "Q": 1}) == [
        ("A", 2, None),
        ("B", 1, None),
    ]
    assert run_load(date(2026, 7, 10), {"P": 9, "Q": 1}) == [
        ("B", 1, out_of_range_date)
    ]
    assert run_load(date(2026, 7, 11), {"P": 1}, close_missing=True) == [("A", 1, None)]


def test_audit_covers_every_lookup_without_reading_fact_table(
    one_policy, upsert, monkeypatch
):
    upsert(claim("A", APRIL), claim("B", None, policy="unknown"), claim("C", None))
    upsert(claim("B", APRIL, policy="unknown"), claim("C", APRIL), claim("D", None))
    with monkeypatch.context() as patch:
        patch.setattr(Table, "read", None)
        write_audit(one_policy, TODAY, [CLAIM])
    audit_df = one_policy.table(AUDIT).read()
    assert values(
        audit_df, "lookup", "rows_in", "misses", "rows_rejected", "rows_kept"
    ) == [(lookup, 4, 1, 2, 2) for lookup in ("customer", "date", "policy")]


def test_upsert_deduplicates_claim_after_rejected_reload(
    spark, tables, one_policy, upsert
):
    upsert(claim("A", APRIL), claim("B", APRIL))
    load_fact(
        one_policy, open_sources(spark, tables(claims=[claim("A", None)])), CLAIM, TODAY
    )
    assert_stats_match_rows(one_policy, CLAIM)
    upsert(claim("A", JANUARY))
    assert values(read_fact_with_rejects(one_policy, CLAIM), "claim_date") == [
        JANUARY,
        APRIL,
    ]


def test_metrics_are_computed_for_fact_stored_without_them(
    spark, tables, one_policy, upsert
):
    sources = open_sources(spark, tables(claims=[claim("A", APRIL), claim("Z", None)]))
    fact_df = build_fact_rows(CLAIM, sources, DimensionKeys(one_policy), TODAY)
    one_policy.table(CLAIM.layout).append(fact_df)
    assert values(upsert(claim("Z", APRIL)), "claim_id") == ["A", "Z"]


def test_streaming_load_maintains_stored_metrics(spark, awkward, warehouse, tmp_path):
    stream_fact_sales_activity(spark, awkward, str(tmp_path))
    assert "tally" in warehouse.table(SALES_ACTIVITY.layout).notes()
    assert_stats_match_rows(warehouse, SALES_ACTIVITY)


def test_late_arriving_claim_is_still_processed(spark, tables, warehouse):
    claims = []
    for claim_id, run_date in (
        ("A", APRIL),
        ("same night", APRIL),
        ("next night", TODAY),
    ):
        claims.append(claim(claim_id, JANUARY) | {"extract_date": JANUARY})
        source_dir = tables(claims=claims, policies=[{"policy_id": "P"}])
        load_or_defer_claims(warehouse, open_sources(spark, source_dir), run_date)
    intake_df = warehouse.table(CLAIM_INTAKE).read()
    assert values(intake_df, "claim_id", "first_attempt", "attempts", "loaded_on") == [
        ("A", APRIL, 2, TODAY),
        ("next night", TODAY, 1, TODAY),
        ("same night", APRIL, 2, TODAY),
    ]


def test_upsert_rejects_earlier_run_date_and_reload_only_fact(
    spark, tables, one_policy, upsert
):
    upsert(claim("A", APRIL))
    batch = open_sources(spark, tables())
    with pytest.raises(ValueError, match="loaded for 2025-07-09"):
        upsert_fact(one_policy, batch, CLAIM, APRIL)
    with pytest.raises(ValueError, match="must be reloaded"):
        upsert_fact(one_policy, batch, INVESTMENT, TODAY)


def test_claim_backfill_is_idempotent(spark, awkward, tmp_path):
    assert_tables_equal(
        *(jobs.upsert_fact_claim(spark, awkward, str(tmp_path)) for _ in range(2))
    )


@pytest.mark.parametrize(
    "job",
    [jobs.insert_new_claims, jobs.assign_surrogate_keys, jobs.retry_parked_claims],
)
def test_replaying_all_batches_does_not_add_or_rewrite_files(
    spark, awkward, tmp_path, job
):
    first_df, rerun_df = (job(spark, awkward, str(tmp_path)) for _ in range(2))
    assert sorted(rerun_df.inputFiles()) == sorted(first_df.inputFiles())


def test_restated_snapshot_overwrites_only_its_partition_with_same_rows(
    spark, awkward, tmp_path
):
    table = Warehouse(spark, f"{tmp_path}/warehouse").table(SALES_SNAPSHOTS)
    jobs.snapshot_sales_activity(
        spark, awkward, str(tmp_path), days=[APRIL, TODAY], restated=[]
    )
    april_df = table.read([APRIL])
    today_df = table.read([TODAY])
    jobs.snapshot_sales_activity(
        spark, awkward, str(tmp_path), days=[APRIL], restated=[]
    )
    assert table.read([TODAY]).inputFiles() == today_df.inputFiles()
    assert table.read([APRIL]).inputFiles() != april_df.inputFiles()
    assert_tables_equal(table.read([APRIL]), april_df)
