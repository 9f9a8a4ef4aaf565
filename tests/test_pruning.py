"""Test that incremental loads read only the data relevant to a batch, avoiding full table scans."""

from dataclasses import replace
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import isnotnull

from coverhouse.operators.merges import compute_key_ranges, scan_matching_rows
from coverhouse.plans.dimensions import CUSTOMER, load_dimensions
from coverhouse.plans.facts import CLAIM, CUSTOMER_SERVICE, accepted_rows, load_fact
from coverhouse.plans.incremental import find_upsert_candidates, upsert_fact
from coverhouse.session import create_literal_df
from coverhouse.sources.catalog import open_sources
from coverhouse.storage.table import TableSpec
from tests.compare import values
from tests.made_up import APRIL, JANUARY, OCTOBER, TODAY

RECORDS = TableSpec(
    "records", {"id": "string", "month": "int"}, "month", rebalance=True, sort_by="id"
)


@pytest.fixture
def scans(configure):
    """Return a function that executes a DataFrame and reports the rows read per scan of a table."""

    def count_scanned_rows(df, table_name: str) -> list[int]:
        configure({"spark.sql.adaptive.enabled": "false"})
        df.collect()
        leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
        return [
            leaf.metrics().apply("numOutputRows").value()
            for leaf in map(leaves.apply, range(leaves.size()))
            if "parquet" in leaf.nodeName()
            and f"/{table_name}/" in leaf.relation().location().rootPaths().toString()
        ]

    return count_scanned_rows


def ids(spark, numbers):
    return create_literal_df(
        spark, [(f"ID{number:07d}",) for number in numbers], "id string"
    )


def write_records(spark, warehouse, month: str):
    """Write 100,000 IDs to 20 files with one row group each, and read them back."""
    table = warehouse.table(RECORDS)
    table.append(
        spark.range(100_000).selectExpr(
            "printf('ID%07d', id) id", f"int({month}) month"
        )
    )
    return table.read()


def test_recent_batch_with_one_old_id_avoids_full_scan(spark, warehouse, scans):
    stored_df = write_records(spark, warehouse, month="id DIV 5000")
    matched_df = scan_matching_rows(
        stored_df, [ids(spark, [12, *range(99_000, 101_000)])]
    )
    assert scans(matched_df, "records") == [10_000]
    assert matched_df.count() == 1_001


def test_bloom_filters_skip_row_groups_that_statistics_cannot(spark, warehouse, scans):
    stored_df = write_records(spark, warehouse, month="id % 20")
    matched_df = scan_matching_rows(
        stored_df, [ids(spark, [*range(3, 100_000, 2_000), 70_008])]
    )
    assert scans(matched_df, "records") == [10_000]
    assert values(matched_df, "month") == [3] * 50 + [8]


def test_sparse_column_filter_skips_parquet_pages(spark, warehouse, scans):
    spec = replace(RECORDS, columns=RECORDS.columns | {"odd": "int"}, rare=("odd",))
    table = warehouse.table(spec)
    df = spark.range(200_000).selectExpr(
        "string(id)", "1 month", "IF(id % 100 = 0, 1, NULL) odd"
    )
    table.append(df)
    matched_df = scan_matching_rows(table.read(), [], [isnotnull("odd")])
    assert scans(matched_df, "records")[0] <= 40_000
    assert matched_df.count() == 2_000


@settings(deadline=None, max_examples=15)
@given(st.lists(st.none() | st.text("ab'😀", max_size=12)), st.integers(1, 6))
def test_key_ranges_respect_limit_and_cover_all_keys(spark, keys, max_ranges):
    ranges = compute_key_ranges(
        create_literal_df(spark, zip(keys), "id string"), "id", max_ranges, most_keys=3
    )
    distinct_keys = sorted(set(keys) - {None})
    if len(distinct_keys) <= max(max_ranges, 3):
        assert ranges == [(key, key) for key in distinct_keys]
    else:
        assert len(ranges) <= max_ranges
        assert all(
            any(lower <= key <= upper for lower, upper in ranges)
            for key in distinct_keys
        )


def test_batch_of_mostly_new_claims_scans_only_file_with_existing_claim(
    spark, tables, one_policy, scans
):
    def make_sources(numbers):
        days = (OCTOBER, JANUARY, APRIL)
        rows = [
            dict(claim_id=f"C{n:04d}", policy_id="P", claim_date=days[n % 3])
            for n in numbers
        ]
        return open_sources(spark, tables(claims=rows))

    load_fact(one_policy, make_sources(range(3_000)), CLAIM, TODAY)
    candidates_df = find_upsert_candidates(
        one_policy, make_sources([1_500, *range(3_000, 4_000)]), CLAIM
    )
    assert scans(candidates_df, CLAIM.name) == [1_000]
    assert values(candidates_df, "claim_id") == ["C1500"]


def test_scan_for_unclustered_ids_is_pruned_by_event_date(
    spark, tables, warehouse, scans
):
    def make_sources(numbers):
        keys = {"customer_id": 1, "employee_id": 1}
        rows = [
            dict(
                keys,
                service_id=f"S{n:05d}",
                interaction_date=datetime(2025, 1 + n % 5, 1, 23),
            )
            for n in numbers
        ]
        undated_row = dict(keys, service_id="A")
        source_dir = tables(
            policyholders=[keys],
            employees=[keys],
            service_interactions=[*rows, undated_row],
        )
        return open_sources(spark, source_dir)

    load_dimensions(warehouse, make_sources([]), CUSTOMER_SERVICE.dimensions, TODAY)
    load_fact(warehouse, make_sources(range(10_000)), CUSTOMER_SERVICE, TODAY)
    candidates_df = find_upsert_candidates(
        warehouse, make_sources(range(0, 10_000, 10)), CUSTOMER_SERVICE
    )
    assert scans(candidates_df, CUSTOMER_SERVICE.name) == [2_000, 1]
    assert candidates_df.count() == 1_001


def test_all_upsert_candidate_conditions_share_one_scan(
    spark, tables, warehouse, scans
):
    def prepare_batch(day, customer_ids, policy_ids, interactions=()):
        source_dir = tables(
            policyholders=[
                dict(customer_id=key, extract_date=day) for key in customer_ids
            ],
            employees=[dict(employee_id=1, extract_date=day)],
            policies=[dict(policy_id=key, extract_date=day) for key in policy_ids],
            service_interactions=[*interactions],
        )
        load_dimensions(
            warehouse, open_sources(spark, source_dir), fact.dimensions, day, True
        )
        return open_sources(spark, source_dir)

    def make_row(service_id, month, customer_id=1, policy_id=None):
        fields = {"interaction_date": datetime(2025, month, 1), "employee_id": 1}
        return dict(
            service_id=service_id,
            customer_id=customer_id,
            policy_id=policy_id,
            **fields,
        )

    fact = CUSTOMER_SERVICE
    interactions = [
        make_row("again", 1),
        make_row("gone", 2, customer_id=2),
        make_row("waits", 3, 1, "Q"),
    ]
    load_fact(
        warehouse,
        prepare_batch(APRIL, [1, 2], "P", [*interactions, make_row("rests", 4)]),
        fact,
        APRIL,
    )
    candidates_df = find_upsert_candidates(
        warehouse, prepare_batch(TODAY, [1], "PQ", interactions[:1]), fact
    )
    assert scans(candidates_df, fact.name) == [3]
    assert values(candidates_df, "service_id") == ["again", "gone", "waits"]


def test_policy_update_reprocesses_claims_only_if_policyholder_changes(
    spark, tables, warehouse
):
    def prepare_batch(day, policies, claims=()):
        source_dir = tables(
            policyholders=[dict(customer_id=key, extract_date=day) for key in (1, 2)],
            policies=[dict(policy, extract_date=day) for policy in policies],
            claims=[*claims],
        )
        load_dimensions(
            warehouse, open_sources(spark, source_dir), CLAIM.dimensions, day
        )
        return open_sources(spark, source_dir)

    extended, sold = (
        dict(policy_id=key, customer_id=1) for key in ("extended", "sold")
    )
    claims = [
        dict(row, claim_id=row["policy_id"], claim_date=APRIL)
        for row in (extended, sold)
    ]
    load_fact(warehouse, prepare_batch(APRIL, [extended, sold], claims), CLAIM, APRIL)
    batch = prepare_batch(
        TODAY, [extended | {"end_date": TODAY}, sold | {"customer_id": 2}]
    )
    assert values(find_upsert_candidates(warehouse, batch, CLAIM), "claim_id") == [
        "sold"
    ]


def test_still_unresolved_foreign_keys_are_not_rescanned(
    spark, tables, warehouse, scans
):
    def prepare_batch(day, policy_ids, interactions=()):
        source_dir = tables(
            policyholders=[dict(customer_id=1, extract_date=day)],
            employees=[dict(employee_id=1, extract_date=day)],
            policies=[
                dict(policy_id=key, end_date=day, extract_date=day)
                for key in policy_ids
            ],
            service_interactions=[*interactions],
        )
        load_dimensions(
            warehouse, open_sources(spark, source_dir), fact.dimensions, day
        )
        return open_sources(spark, source_dir)

    fact = CUSTOMER_SERVICE
    base_row = {"customer_id": 1, "employee_id": 1}
    interactions = [
        dict(
            base_row,
            service_id=key,
            policy_id=key,
            interaction_date=datetime(2025, month, 1),
        )
        for month, key in enumerate("APQXZ", 1)
    ]
    load_fact(warehouse, prepare_batch(APRIL, "P", interactions), fact, APRIL)
    candidates_df = find_upsert_candidates(warehouse, prepare_batch(TODAY, "PQ"), fact)
    assert scans(candidates_df, fact.name) == [1]
    assert values(candidates_df, "service_id") == ["Q"]


def test_rejected_claim_is_retried_only_when_its_dimension_rows_arrive(
    spark, tables, warehouse
):
    def prepare_batch(
        day, customer_ids=(), policies=(), claim_ids=(), dimensions=CLAIM.dimensions
    ):
        source_dir = tables(
            policyholders=[
                dict(customer_id=key, extract_date=day) for key in customer_ids
            ],
            policies=[
                dict(policy_id=p, customer_id=c, extract_date=day) for p, c in policies
            ],
            claims=[
                dict(claim_id=key, policy_id=key, claim_date=APRIL) for key in claim_ids
            ],
        )
        load_dimensions(warehouse, open_sources(spark, source_dir), dimensions, TODAY)
        return open_sources(spark, source_dir)

    first_batch = prepare_batch(
        JANUARY, [1], [("unheld", 2)], ["early", "orphan", "unheld"]
    )
    load_fact(warehouse, first_batch, CLAIM, JANUARY)
    upsert_fact(warehouse, first_batch, CLAIM, JANUARY)
    second_batch = prepare_batch(APRIL, policies=[("early", 1)])
    assert "orphan" not in values(
        find_upsert_candidates(warehouse, second_batch, CLAIM), "claim_id"
    )
    upsert_fact(
        warehouse, prepare_batch(APRIL, [2], dimensions=[CUSTOMER]), CLAIM, APRIL
    )
    assert values(accepted_rows(warehouse, CLAIM), "claim_id") == ["early"]
    upsert_fact(warehouse, prepare_batch(TODAY), CLAIM, TODAY)
    assert values(accepted_rows(warehouse, CLAIM), "claim_id") == ["early", "unheld"]
